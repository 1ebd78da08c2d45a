"""Text operators against brute-force versions, round trips and held-out rows.  All texts are made up."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import (chats, decontamination, dedup, languages, main_text, near_duplicates, repeats,
                           sentencepieces, token_files)

DOC = "doc_id long, text string, n_tokens string"  # one column name clashes with a result
ODD = [None, "", " ", "  a", "it's 'tis x'y", "foo123 45bar ", "a b c", "中文 测试。", "é ß—“x”.,", "\n\n x\n", "tab\tx \t y\r\n",
       "x²½ Ⅷ", "<|endoftext|> </s> <s>", "naïve×y÷z"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, texts):
    return spark.createDataFrame([(i, x, "given") for i, x in enumerate(texts)], DOC)


def test_token_files_hold_the_library_s_ids(spark, rng, tokenizers, work_dir):
    from tokenizers import Tokenizer
    model = open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8").read()
    texts = ODD + ["".join(rng.choice("ab1 \n'é.,×²\t 中-") for _ in range(rng.randrange(60))) for _ in range(200)]
    token_files.write_tokens(frame(spark, texts), f"{work_dir}/ids", model)
    found = sorted(token_files.read_tokens(spark, f"{work_dir}/ids").collect())
    plain, start = Tokenizer.from_str(model), 0
    plain.encode_special_tokens = True
    for row, text in zip(found, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    token_files.write_tokens(frame(spark, texts).limit(0), f"{work_dir}/none", model)
    assert token_files.read_tokens(spark, f"{work_dir}/none").isEmpty()


def test_any_token_can_be_read_alone(rng):
    ids = np.array([rng.choice([0, 5, 255, 256, 50_000, 2**24, 2**32 - 1]) for _ in range(3000)], np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_pieces_equal_the_sentencepiece_library_s(spark, tokenizers):
    model = open(f"{tokenizers}/piece_bpe_32k.model", "rb").read()
    rows = sentencepieces.decode_pieces(sentencepieces.encode_pieces(frame(spark, ODD), model, verify=True), model, into="back").collect()
    assert all(r.pieces.parity and r.pieces.round_trip and r.back == (r.text or "") for r in rows)


@pytest.mark.parametrize("window, pass_bytes", [(10, 1 << 24), (3, 60)])
def test_benchmark_passages(spark, rng, window, pass_bytes):
    def text(n):
        return "".join(rng.choice(["a", "b", "c", "dd", "é"]) + rng.choice([" ", ". ", "\n"]) for _ in range(n))

    items = [(i, text(rng.choice([0, 1, 2, 3, 6, 14]))) for i in range(12)] + [(50, None), (None, "a b")]
    texts = [text(rng.randrange(40)) for _ in range(150)] + [None, ""]
    found = decontamination.find_passages(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                          "found", window=window, pass_bytes=pass_bytes).collect()
    for row in found:
        own, hit, named = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row.text)), set(), set()
        for item, said in items:
            said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(said)) if item is not None else []
            for i in range(max(len(said) - window + 1, min(len(said), 1))):
                part = said[i:i + window]
                for k in range(len(own) - len(part) + 1):
                    if own[k:k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        named.add(str(item))
        assert (row.found.n_words, sum(s.words for s in row.found.spans), row.found.items) == (len(own), len(hit), sorted(named))


def test_exact_copies(spark):
    rows = sorted(dedup.exact_copies(frame(spark, ["a b", "a  b", "a\tb", None, "", " x"])).collect())
    assert [(r.keep_id, r.group_size, r.kept) for r in rows] == [
        (0, 3, True), (0, 3, False), (0, 3, False), (3, 2, True), (3, 2, False), (5, 1, True)]


def test_copies_are_dropped_by_row(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, "A"), (5, "A"), (5, "B"), (7, "C"), (7, "C"), (None, "D"), (None, "D"), (None, "B")]
    left = dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(left, key=lambda r: r.text) == [(3, "A"), (5, "B"), (7, "C"), (None, "D")]
    near = [(9, long), (4, long + " x"), (4, "other"), (None, long + " y"), (None, "more")]
    left = corpus_pipeline.no_near_copies(spark, spark.createDataFrame(near, "doc_id long, text string"), "").collect()
    assert sorted(left, key=lambda r: r.text) == [(None, "more"), (4, "other"), (4, long + " x")]


def test_near_duplicates(spark, rng):
    vocabulary, texts = [f"w{i}" for i in range(300)], [None, "", "a b", "A  b"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 6, 8, 12, 40, 150]))]
        for _ in range(rng.choice([1, 2, 3, 20])):
            words = list(base)
            for _ in range(rng.randrange(max(2, len(words) // 18))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = sorted(near_duplicates.near_duplicates(frame(spark, texts)).collect())
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_pairs_are_ruled_out_without_their_full_sets(spark):
    draw, sets = np.random.default_rng(5), []
    for size in (1, 3, 33, 64, 400, 3000):
        base = draw.integers(0, 2**63, size).astype(np.uint64)
        for share in (1, 0.93, 0.9, 0.8, 0.5):  # of the first set, with as many new ones
            kept = base[:round(size * share)]
            sets.append(np.unique(np.concatenate([kept, draw.integers(0, 2**63, size - len(kept)).astype(np.uint64)])))
    rows = [(i, len(x), bytearray(near_duplicates.parities(x))) for i, x in enumerate(sets)]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))]
    left = near_duplicates.possible_links(spark.createDataFrame(pairs, "a long, b long"),
                                          spark.createDataFrame(rows, "id long, n long, parities binary")).collect()
    found, common = {(r.a, r.b) for r in left}, {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
    links = {(a, b) for a, b in pairs if near_duplicates.linked(common[a, b], len(sets[a]), len(sets[b]))}
    assert links <= found
    assert all(common[pair] * 2 > len(sets[pair[0]]) for pair in found if len(sets[pair[0]]) > 3)


def test_a_passage_of_many_documents_is_not_looked_up(spark):
    draw, sets = np.random.default_rng(5), []
    passage = draw.integers(0, 2**63, 60)
    for _ in range(40):
        own = np.concatenate([passage, draw.integers(0, 2**63, 40)])
        sets += [own, np.append(own[:-5], draw.integers(0, 2**63, 5))]
    rows = [(i, len(x), bytearray(np.sort(x).astype("<u8").tobytes())) for i, x in enumerate(sets)]
    index = near_duplicates.rarest_shingles(spark.createDataFrame(rows, "id long, n long, tokens binary")).collect()
    names: dict[int, set[int]] = {}
    for r in index:
        names.setdefault(r.name, set()).add(r.id)
    assert sorted({tuple(sorted(x)) for x in names.values()}) == [(i, i + 1) for i in range(0, 80, 2)]


def test_no_part_gets_all_ledgers():
    names, part = np.arange(8, dtype=np.uint64), np.repeat(np.arange(4), 2)
    carriers = []
    for source in range(8):
        sent = repeats.messages(source, 4, part, names, part, names, [np.arange(3), np.arange(4)]).to_pylist()
        heads = [row for row in sent if row["ledger"] is not None]
        assert [x.tolist() for x in repeats.read_ledger(heads[0]["ledger"])] == [[0, 1, 2], [0, 1, 2, 3]]
        carriers += [row["part"] for row in heads]
    assert sorted(carriers) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_repeated_strings(spark, rng):
    def text(n):
        return "".join(rng.choice("abcdefghij klmné") for _ in range(n))

    shared, size = [text(rng.randrange(150, 700)) for _ in range(8)], repeats.LENGTH
    texts = ["".join(rng.choice([text(rng.randrange(300)), rng.choice(shared)[rng.randrange(60):]]) for _ in range(rng.randrange(5)))
             for _ in range(120)] + [None, "", "z" * 1000, "q" * 200, "w" * 199]
    raw = [(x or "").encode() for x in texts]
    often = collections.Counter(x[i:i + size] for x in raw for i in range(len(x) - size + 1))
    for row, text in zip(sorted(repeats.without_repeats(frame(spark, texts), "left").collect(), key=lambda r: r.doc_id), raw):
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if often[text[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        assert row.left.n_removed == sum(gone)
        assert hashlib.sha256(row.left.kept).digest() == hashlib.sha256(bytes(x for x, y in zip(text, gone) if not y)).digest()


def test_control_strings_survive_formatting(rng):
    parts = ["\\", "<", "|", ">", "s", "/", "</s>", "[INST]", "<|", "|>", "a", "[", "]"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        turns = [{"role": "assistant", "text": text}, {"role": text, "text": ""}]
        made, spans = chats.render(turns)
        assert chats.parse(made) == turns
        assert chats.unescape(made[spans[0]["start"]:spans[0]["end"]]) == text
        assert not any(x in chats.escape(text) for x in chats.CONTROL)


def test_layouts_are_told_apart_by_their_fields(spark):
    rows = spark.createDataFrame([(1, [("human", "hi"), ("gpt", None)], None, None, None), (2, None, "do", "x", "y"), (3, None, "do", None, "y"),
                                  (4, None, None, "q", None)],
                                 "id int, conversations array<struct<from string, value string>>, instruction string, input string, output string")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chats.canonical_turns(rows).collect()}
    assert found == {1: [("user", "hi"), ("assistant", "")], 2: [("user", "do\n\nx"), ("assistant", "y")],
                     3: [("user", "do"), ("assistant", "y")], 4: None}


def test_articles_without_menus_and_footers():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy now</div><article><h1>T &amp; U</h1>"
            "<p><b>One  two three<br><p>four <i>five</i> six seven</article><footer>&copy; me</footer>")
    weights = main_text.learn([page] * 5)
    assert main_text.extract(page, weights) == "T & U\nOne two three\nfour five six seven"
    assert main_text.extract(page.replace("article", "div"), weights) == "T & U\nOne two three\nfour five six seven"
    assert main_text.extract("", weights) == main_text.extract("<nav>x</nav>", weights) == ""


def test_wrappers_named_like_asides_keep_their_article():
    story = "<p>" + "one two three four five " * 20 + "</p>"
    article, menu = f"<article class='post tag-social'>{story}</article>", "<nav>Home</nav><div class='sidebar'>Buy now</div>"
    weights = main_text.learn([f"<body>{menu}{article}</body>"] * 5)
    for page in (f"<body class='single no-sidebar'>{menu}{article}</body>", f"<body><form id=all>{menu}{article}</form></body>",
                 f"<body><div class='has-sidebar'>{menu}<div>{story}</div></div></body>", f"<head><title>T</title><body>{menu}{article}",
                 f"<form><main class='with-menu'>{menu}{article}</main></form>"):
        assert main_text.extract(page, weights) == " ".join(["one two three four five"] * 20), page
    comments = "".join(f"<article class='comment'>{story}</article>" for _ in range(3))
    assert main_text.extract(f"<body>{article}<section class='comments'>{comments}</section>", weights).count("one") == 20


def test_languages_of_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    network = languages.train(documents.where(~languages.held_out()))
    found = languages.detect_language(documents.where(languages.held_out()), network, "found")
    assert found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0] > 0.95
    odd = languages.detect_language(frame(spark, [None, "", "12 34"]), network, "found").collect()
    assert {(r.found.lang, r.found.score) for r in odd} == {("und", 0.0)}


def test_texts_of_no_certain_language_are_dropped(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    # Made up: letters of no language, without a label.
    noise = spark.createDataFrame([(-1, None, "A" * 400), (-2, None, "7f3a9c" * 80), (-3, None, "12 34")], documents.schema)
    left = corpus_pipeline.known_language(spark, documents.unionByName(noise), "")
    assert left.where("doc_id < 0").isEmpty() and left.count() == documents.count()
    unlabelled = documents.limit(20).withColumn("lang", F.lit(None).cast("string")).unionByName(noise)
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 22
