"""Laws of the name cutter on random names."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.operators import keywords

LEXICON = [("绿茶", 1, "n"), ("茶杯", 1, "n"), ("茶", 1, "n"), ("陶瓷杯", 1, "n"), ("和", 1, "c"),
           ("ml", 1, "eng"), ("杯子", 1, None)]
ALPHABET = list("绿茶杯陶瓷和子水") + list("ab7Ｚ５") + [" ", "，", "!", "+", "　", "-"]
NAMES = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=14), min_size=1, max_size=6)


def _cut(text, words):
    """Reference cutter written out plainly for the test."""
    import unicodedata

    def kind(ch):
        if "一" <= ch <= "鿿":
            return "han"
        cat = unicodedata.category(ch)
        return "alnum" if cat.startswith("L") or cat == "Nd" else "other"

    runs, i = [], 0
    while i < len(text):
        k = kind(text[i])
        j = i + 1
        if k != "other":
            while j < len(text) and kind(text[j]) == k:
                j += 1
        runs.append((k, text[i:j]))
        i = j
    out = []
    for k, run in runs:
        if k != "han":
            out.append(run)
            continue
        i = 0
        while i < len(run):
            best = 1
            for n in range(2, len(run) - i + 1):
                if run[i:i + n] in words:
                    best = n
            out.append(run[i:i + best])
            i += best
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(NAMES)
def test_tokens_follow_longest_match(spark, names):
    rows = [("v1", i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "env string, item_id bigint, display_name string")
    lex = spark.createDataFrame(LEXICON, "word string, freq bigint, pos string")
    got = {}
    for r in keywords.item_tokens(df, lex).collect():
        got.setdefault(r.item_id, []).append((r.position, r.token))
    words = {w for w, _, _ in LEXICON}
    for i, name in enumerate(names):
        toks = [t for _, t in sorted(got.get(i, []))]
        assert "".join(toks) == name
        assert [p for p, _ in sorted(got.get(i, []))] == list(range(len(toks)))
        assert toks == _cut(name, words)


def test_long_texts_cut_whole(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = docs.select(F.lit("docs").alias("env"), F.col("doc_id").alias("item_id"),
                        F.col("text").alias("display_name"))
    tokens = keywords.item_tokens(names, spark.read.parquet(f"{root}/lexicon.parquet"))
    back = tokens.groupBy("item_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "token"))), lambda x: x["token"]), "").alias("back"))
    joined = names.join(back, "item_id", "left")
    assert joined.where(F.coalesce("back", F.lit("")) != F.col("display_name")).count() == 0
    assert tokens.count() > docs.count()
