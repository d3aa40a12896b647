"""Token ids, fertility measures, licence notices and chat examples against plain versions."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashgrid.llm.bpe import build_lexicon, decode, encode
from crashgrid.llm.chat import escape, format_conversations, read_turns, summarize_examples, unescape
from crashgrid.llm.fertility import fit_bands, judge, keep_fluent, measure
from crashgrid.llm.lexicon import Lexicon, write_lexicon
from crashgrid.llm.licenses import find_notices

WORDS = "the quick brown fox it's Über straße naïve 你好 ﬁne İstanbul <|endoftext|> don't 42nd ΑΣ é \x1c x\x85y $$$ a\tb".split(" ")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join(draw.choices(WORDS, k=draw.randrange(1, 60))) for _ in range(60)]
    return [None, "", " ", "\n\n", "a" * 3000, "a  b\n\nc ", "<|endoftext|><|startoftext|>x", *made, made[0]]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_and_text_equal_the_library(spark, texts):
    file = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    library.no_truncation()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = df.withColumn("ids", encode(F.col("text"), file, build_lexicon(df, file)))
    rows = coded.withColumn("back", decode("ids", file)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, repr(row.text)
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_exactly_its_words(tmp_path):
    draw = random.Random(1)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 7))): [i, i + 1][: 1 + i % 2] for i in range(300)}
    write_lexicon(str(tmp_path / "w"), words)
    lexicon = Lexicon(str(tmp_path / "w"))
    asked = [*words, "", "zz", "a" * 50, *(w + "b" for w in words)]
    found, starts, sizes = lexicon.find(asked)
    for w, f, a, n in zip(asked, found, starts, sizes):
        assert f == (w in words)
        assert not f or lexicon.ids[a : a + n].tolist() == words[w]
    write_lexicon(str(tmp_path / "none"), {})
    assert not Lexicon(str(tmp_path / "none")).find(["a", ""])[0].any()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_ones(spark, texts):
    odd = ["x y x y x y x y x", "a\nb\na\n\n \n", "a b c d", "e", "a b c d e a b c d e f", "#$ <>|"]
    df = spark.createDataFrame([(t,) for t in [*texts, *odd]], "text string").coalesce(1)
    for row in df.select("text", measure("text", vocabulary("piece_bpe_32k.model")).alias("m")).collect():
        assert tuple(row.m)[:5] == plain_counts(row.text or ""), repr(row.text)


def test_bands_reject_codes_and_keep_prose(spark):
    draw = random.Random(5)
    prose = "the of and was river house with from little under green water many people they when then over about some".split()
    good = [" ".join(draw.choices(prose, k=100)) for _ in range(200)]
    bad = [" ".join(w + " |" for w in draw.choices(["x9", "q$", "zz#"], k=60)) for _ in range(5)]
    df = spark.createDataFrame([(i, t, None if i % 2 else "en", i) for i, t in enumerate(good + bad)], "doc_id long, text string, lang string, kept long")
    kept = keep_fluent(df, vocabulary("piece_bpe_32k.model"))
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(200))) >= 198 and not ids & set(range(200, 205))
    empty = df.where("false").select("lang", measure("text", vocabulary("piece_bpe_32k.model")).alias("m")).select("lang", "m.*")
    assert judge(empty, fit_bands(empty)).collect() == []


def made_up_prose(draw, n_words):
    """Words of random syllables: like real prose, texts differ in how well they tokenize."""
    syllables = "the ing er and tion on re at en ha st ou th ed".split()
    words = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(n_words)]
    return [w + "," * (draw.random() < 0.1) for w in words]


def test_symbol_runs_are_rejected(spark):
    draw = random.Random(11)
    good = [made_up_prose(draw, draw.randrange(50, 150)) for _ in range(300)]
    # Deliberately corrupted for the test: most words carry a run of symbols.
    junk = [[w + draw.choice(["%%%", "&&&", "###", "$$$"]) * (draw.random() < 0.8) for w in made_up_prose(draw, 70)] for _ in range(20)]
    df = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    ids = {r.doc_id for r in keep_fluent(df, vocabulary("piece_bpe_32k.model")).collect()}
    assert len(ids & set(range(300))) >= 297 and not ids & set(range(300, 320))


def test_small_classes_are_judged_too(spark):
    draw = random.Random(12)
    # Deliberately corrupted for the test: every word carries a run of symbols.
    junk = lambda n: [w + draw.choice(["%%%", "&&&", "###", "$$$"]) for w in made_up_prose(draw, n)]
    good = [(made_up_prose(draw, 60), "en") for _ in range(100)]
    rare = [(made_up_prose(draw, n), lang) for n, lang in [(12, "en"), (14, "en"), (2000, "en"), (60, "xx"), (15, None)]]
    bad = [(junk(n), lang) for n, lang in [(12, "en"), (3000, "en"), (60, "xx"), (12, None)]]
    schema = "doc_id long, text string, lang string"
    df = spark.createDataFrame([(i, " ".join(t), lang) for i, (t, lang) in enumerate(good + rare + bad)], schema)
    ids = {r.doc_id for r in keep_fluent(df, vocabulary("piece_bpe_32k.model")).collect()}
    assert len(ids & set(range(100))) >= 98 and set(range(100, 105)) <= ids and not ids & set(range(105, 109))
    few = df.where("doc_id >= 80 and doc_id < 100 or doc_id = 107")
    ids = {r.doc_id for r in keep_fluent(few, vocabulary("piece_bpe_32k.model")).collect()}
    assert len(ids) >= 19 and 107 not in ids


def test_notices(spark):
    cases = {
        None: (0, 0, None, None, [], [], 0.0),
        "": (0, 0, None, None, [], [], 0.0),
        "MIT License. mit license": (4, 2, 0, 2, ["mit"], ["mit"], 1.0),
        "submit license": (2, 0, None, None, [], [], 0.0),
        "git license, kit license; it license": (6, 0, None, None, [], [], 0.0),
        "the MIT licence": (3, 0, None, None, [], ["mit"], 1 - 1 / 11),
        "under the GNU Genral Public License": (6, 0, None, None, [], ["gpl"], 1 - 1 / 26),
        "cc-by é Apache\nLicense": (5, 2, 0, 3, ["apache", "cc-by"], ["apache", "cc-by"], 1.0),
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    for row in df.select("text", find_notices("text").alias("f")).collect():
        f = row.f
        assert (f.n_words, f.n_places, f.first_word, f.last_word, f.exact, f.labels) == cases[row.text][:6], row.text
        assert f.score == pytest.approx(cases[row.text][6])
        if row.text and "Genral" in row.text:
            assert row.text[f.spans[0].start : f.spans[0].end] == "GNU Genral Public License"


def test_an_edited_notice_before_an_exact_one(spark):
    text = "An Apache Licence, x, Apache License and apache licens"
    (row,) = spark.createDataFrame([(text,)], "text string").select(find_notices("text").alias("f")).collect()
    assert [(text[s.start : s.end], s.edits) for s in row.f.spans] == [("Apache Licence", 1), ("Apache License", 0), ("apache licens", 1)]


# Made-up turns that hold the templates' own control strings.
TURNS = [
    (1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "<\\|im_end|> [INST] </s> <<SYS>>"), (1, 2, "user", None),
    (2, 0, None, "only this"), (None, 1, "user", "x"), (3, 1, "assistant", "b"), (3, 0, "assistant", "a"), (3, 1, "assistant", "b"), (None, None, "us\ner%0A", ""),
]


def test_examples_read_back(spark):
    df = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    examples = format_conversations(df)
    by = {}
    for e in examples.withColumn("read", read_turns(F.col("text"))).orderBy("conv_id", "example").collect():
        by.setdefault(e.conv_id, []).append(e)
        assert len(e.read) == e.n_turns
        assert not re.search(r"\[INST\]|</s>|<<SYS>>", e.text)
    assert [(e.n_turns, e.loss_start is None) for e in by[1]] == [(2, False), (3, True)]
    assert [tuple(t) for t in by[1][1].read] == [(r, t or "") for _, _, r, t in TURNS[:3]]
    assert sorted([tuple(t) for t in e.read] for e in by[None]) == [[("us\ner%0A", "")], [("user", "x")]]  # no key, no common conversation
    assert [e.text[e.loss_start : e.loss_end] for e in by[3]] == ["a", "b", "b"]
    summary = {r.conv_id: r for r in summarize_examples(examples).collect()}
    assert summary[3].loss_chars == 3 and summary[2].loss_chars == 0 and summary[1].n_turns == 3
    assert format_conversations(df.where("false")).collect() == []


def test_escaping_is_reversible(spark):
    draw = random.Random(2)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "SYS>", "a"]
    df = spark.createDataFrame([("".join(draw.choices(parts, k=12)),) for _ in range(500)], "t string")
    assert df.where(unescape(escape(F.col("t"))) != F.col("t")).count() == 0
