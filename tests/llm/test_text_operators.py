"""Corpus operators against brute force and exact round trips, on invented texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedwright.llm import byte_bpe, digest, jaccard, length_histogram, packing, repeats, surrogates, text_stats, weak_labels
from feedwright.llm.decision_list import first_match, learn_rules
from feedwright.llm.jobs import RULE_STATISTICS

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefgh") for _ in range(RANDOM.randint(2, 8))) for _ in range(2000)]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


PASSAGE = prose(120)
TEXTS = [
    None, "", " ", "one two", "one two", prose(60), PASSAGE + " " + prose(40), prose(30) + PASSAGE, PASSAGE[:-1] + "#",
    "x" * 900, "ab" * 300, "é" * 350, PASSAGE * 3, "y" * 400, prose(3000), PASSAGE + " end", "a b c d e " * 30,
]


@pytest.fixture(scope="module")
def table(spark):
    """Documents with a repeated row and columns named like the operators' own."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, kept string, block double")


def test_byte_bpe_equals_library_and_round_trips(spark, table):
    ids = byte_bpe.encode(F.col("text"))
    rows = table.select("text", ids.alias("ids")).withColumn("back", byte_bpe.decode(F.col("ids"))).collect()
    with open(byte_bpe.default_rank_file(), "rb") as f:
        bpe = byte_bpe.ByteBpe(f.read())
    for r in rows:
        assert (r.ids, r.back) == (None, None) if r.text is None else bytes(r.back) == r.text.encode()
        if r.text:
            whole = bpe.encode(r.text).tolist()
            assert r.ids == whole and bpe.encode(r.text, chunk=50).tolist() == whole


def test_length_histogram(spark):
    lengths = [0, 3, 3, 9000, 20000, None]
    table = length_histogram.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens int"))
    known = [n for n in lengths if n is not None]
    for r in table.collect():
        assert r.docs_at_least == sum(n >= r.n_tokens for n in known)
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in known)
    assert length_histogram.quantile(table, 0.5) == 3
    assert length_histogram.truncated_total(table, 100) == 206


def test_packing_is_gapless_and_full(spark, table):
    pieces = packing.pack(packing.token_pieces(table, capacity=64), capacity=64).collect()
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    first_fit = []
    for length in sorted((p.length for p in pieces), reverse=True):
        room = next((i for i, used in enumerate(first_fit) if used + length <= 64), None)
        if room is None:
            first_fit.append(length)
        else:
            first_fit[room] += length
    assert len(places) <= len(first_fit)
    assert {p.doc_id for p in pieces} == set(range(len(TEXTS)))


def test_word_tokenizer_equals_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, "rb") as f:
        ours = packing.WordTokenizer(f.read())
    texts = [t or "" for t in TEXTS] + ["\x1ca b c", "O'Neil's 12ab ÉCOLE ́x <|endoftext|>", "ΣΑΣ İI. ǅ. é.,"]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [list(memoryview(ids).cast("I")) if ids else [] for ids in ours.encode(texts)] == want


def test_repeats_equal_brute_force(spark, table):
    length = 400
    rows = table.collect()
    seen = Counter(b[i : i + length] for r in rows for b in [(r.text or "").encode()] for i in range(len(b) - length + 1))
    want = Counter()
    for r in rows:
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        want[r.doc_id, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()] += 1
    got = repeats.remove_repeats(table).select("doc_id", F.sha2("kept", 256).alias("kept")).collect()
    assert Counter(map(tuple, got)) == want


def test_similar_documents_equal_brute_force(spark):
    base = WORDS[:100]
    variants = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 100, 9)]
    texts = [None, "", "one two", "one two", " ".join(base), " ".join(base), *variants, prose(80)]
    sets = []
    for t in texts:
        w = (t or "").split()
        n = min(5, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_links for r in sorted(found)] == links
    assert {r.doc_id for r in found if r.class_id == 4} == set(range(4, 6 + len(variants)))


def test_near_copies_are_dropped_whatever_their_ids(spark):
    one, two, three = prose(80), prose(80), prose(80)
    rows = [(1, one), (1, two), (2, one + " end"), (None, three), (None, three), (None, three + " end"), (3, None), (4, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r.text or "").removesuffix(" end") for r in kept) == {one: 1, two: 1, three: 1, "": 2}


def test_surrogates_keep_identity_and_format(spark):
    """All names, numbers and credentials here are made up for the test."""
    text = (
        "Mr. John Smith, Mrs Ann Lee, Mr John Smith; (212) 555-1234 or 212-555-1234; 4111 1111 1111 1111; "
        "a.b@c.example, A.b@c.example; 10.2.3.4; password=abc12345; госпожа Иванова"
    )
    table = spark.createDataFrame([(1, text, 7), (1, text, 7), (2, None, 7), (None, "", 7), (3, "plain", 7)], "doc_id int, text string, kind int")
    rows = surrogates.replace_personal_data(table, "key").collect()
    assert Counter(r.text for r in rows)[None] == 1 and len(rows) == 5
    changed = {r.text for r in rows if r.doc_id == 1}.pop()
    for private in ("Smith", "Lee", "555-1234", "4111 1111", "c.example", "10.2.3.4", "abc12345", "Иванова"):
        assert private not in changed
    names, phones, card = changed.split("; ")[:3]
    assert names.split(", ")[0].removeprefix("Mr. ") == names.split(", ")[2].removeprefix("Mr ")
    assert [c for c in phones.split(" or ")[0] if c.isdigit()] == [c for c in phones.split(" or ")[1] if c.isdigit()]
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10 == 0


def test_credentials_are_found_in_all_spellings(spark):
    """All credentials here are made up for the test."""
    spellings = [
        'TOKEN = "{}"', '{{"token": "{}"}}', "access_token={}", "AWS_SECRET_ACCESS_KEY={}", "PASSWORD={}", "'db-password' : '{}'",
        "Api-Key: {}", "clientSecret={}", "token={}",
    ]
    table = spark.createDataFrame([(i, s.format("q7Rt2mXw9")) for i, s in enumerate(spellings)], "doc_id int, text string")
    changed = [r.text for r in sorted(surrogates.replace_personal_data(table, "key").collect())]
    secret = changed[-1].removeprefix("token=")
    assert secret != "q7Rt2mXw9" and changed == [s.format(secret) for s in spellings]


def test_whole_names_and_addresses_are_replaced(spark):
    """All names and addresses here are made up for the test."""
    mentions = [
        "Mr John Paul Smith", "Mrs McDonald", "Mr J. Smith", "Mr J.R.R. Smith", "Ms Mary-Ann O'Neil", "Mr John F Smith", "Mr SMITH", "Herr von Stein",
        "Monsieur D’Arc", "Mr Vincent van Berg", "müller@firma.de", "иван.петров@почта.рф", "info@bücher.de", "用户@例子.cn",
    ]
    table = spark.createDataFrame([(i, f"so {m}, I say") for i, m in enumerate(mentions)], "doc_id int, text string")
    for m, r in zip(mentions, sorted(surrogates.replace_personal_data(table, "key").collect())):
        title = m.split(" ")[0] + " " if " " in m else ""
        assert r.text.startswith("so " + title) and r.text.endswith(", I say")
        changed = r.text[len("so " + title) : -len(", I say")]
        # Initials stay initials, given names and the surname each become one word.
        given = re.sub(r" ?(van|von) |\S+$", "", m.removeprefix(title)).split()
        plain = " ".join([re.sub(r"[A-Z]", "[A-Z]", g.replace(".", r"\.")) if "." in g or len(g) == 1 else "[A-Z][a-z]+" for g in given] + ["[A-Z][a-z]+"])
        plain = plain if title else r"\S+@mail\.example\.org"
        assert re.fullmatch(plain, changed) and not set(re.findall(r"\w{3,}", m.removeprefix(title))) & set(re.findall(r"\w+", changed))
    beside = "联系bob@firma.example谢谢; Mr Smith's car; Mr Smith I know; Mr Smith. He"
    text = surrogates.replace_personal_data(spark.createDataFrame([(beside,)], "text string"), "key").first().text
    assert re.fullmatch(r"联系\w+@mail\.example\.org谢谢; Mr (\w+)'s car; Mr \1 I know; Mr \1\. He", text)


def test_surnames_and_given_names_differ(spark):
    """All names here are made up for the test."""
    names = [("surname latin", f"name{i}") for i in range(1400)] + [(f"given {g} latin", f"{g}{i}") for g in ("male", "female") for i in range(200)]
    first = surrogates.surrogate_table(spark.createDataFrame(names, "kind string, entity string"), "key").collect()
    assert len(first) == len(names)
    for part, count in (("surname", 1400), ("given", 400)):
        assert len({r.surrogate for r in first if r.kind.startswith(part)}) == count
    # The surrogate of a man's given name now occurs as a woman's real one.
    used = next(r for r in first if r.entity == "male0")
    real = [(used.kind, used.entity), ("given female latin", used.surrogate.lower())]
    again = surrogates.surrogate_table(spark.createDataFrame(real, "kind string, entity string"), "key").collect()
    assert used.surrogate not in {r.surrogate for r in again}


def test_all_mentions_of_one_person_or_number_agree(spark):
    """All names and numbers here are made up for the test."""
    text = "Mr John Smith|Mr Smith|Mr J. Smith|Mrs Ann Smith|Mr Peter Smith|Mr P. Jones|+1 (212) 555-1234|(212) 555-1234|212-555-1234"
    table = spark.createDataFrame([(text,)], "text string")
    full, alone, initial, ann, peter, other, *numbers = surrogates.replace_personal_data(table, "key").first().text.split("|")
    surname = alone.removeprefix("Mr ")
    assert surname != "Smith" and all(m.endswith(" " + surname) for m in (full, initial, ann, peter)) and surname not in other
    assert initial == f"Mr {full.split(' ')[1][0]}. {surname}" and len({full, ann, peter}) == 3
    digits = [re.sub(r"\D", "", n) for n in numbers]
    assert digits[0] == "1" + digits[1] and digits[1] == digits[2] != "2125551234"
    assert [re.sub(r"\d", "0", n) for n in numbers] == ["+0 (000) 000-0000", "(000) 000-0000", "000-000-0000"]


def test_digest_is_stable_and_tells_edits_apart():
    first, other = prose(400), prose(400)
    edited = first[: 3 * len(first) // 4] + other[: len(first) // 4]
    codes = digest._codes([digest.digest(t.encode()) for t in (first, first, edited, other)])[1].astype(int)
    apart = [abs(codes[0] - c).sum() for c in codes]
    assert apart[1] == 0 < apart[2] < apart[3]
    assert digest.digest(b"") == digest.digest(b"")


def test_copies_are_sampled_like_other_texts(spark, monkeypatch):
    copied = prose(40)
    rows = [(i if i % 2 else None, copied if i % 3 == 0 else f"{prose(20)} {'!? ' * (i % 40)}") for i in range(3000)]
    counted, seen = weak_labels.with_votes, []

    def watched(documents, *rest):
        seen.append((documents.count(), documents.where(F.col("text") == copied).count()))
        return counted(documents, *rest)

    monkeypatch.setattr(weak_labels, "with_votes", watched)
    weak_labels.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), training_documents=600)
    assert seen[0] == (3000, 1000)
    assert 500 < seen[1][0] < 700 and 140 < seen[1][1] < 260


def test_quality_models_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = weak_labels.score_quality(documents).select("doc_id", "accepted").join(labels, "doc_id")
    assert judged.where("accepted = (quality = 1)").count() >= 0.95 * judged.count()

    # Rules need more labelled documents than the small table has.
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    counts = text_stats.word_statistics(documents).join(labels, "doc_id").withColumn("bad", F.expr("quality = 0"))
    shares = counts.select("doc_id", "bad", *(F.expr(e).cast("double").alias(n) for n, e in RULE_STATISTICS.items()))
    rules = learn_rules(shares.where("doc_id % 2 = 0"), list(RULE_STATISTICS))
    held_out = shares.where("doc_id % 2 = 1").withColumn("caught", first_match(rules).isNotNull())
    assert held_out.where("caught = bad").count() >= 0.95 * held_out.count()
    assert learn_rules(shares.limit(0), list(RULE_STATISTICS)) == []
