"""Corpus operators against plain versions of themselves, on rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventlens.llm import quality, text_rules
from eventlens.llm.boilerplate import remove_shared_lines
from eventlens.llm.byte_bpe import encode_and_decode, read_ranks
from eventlens.llm.fingerprints import contained_share, text_fingerprint
from eventlens.llm.packing import pack_documents, plan_slots
from eventlens.llm.quality import score_quality
from eventlens.llm.sharding import assign_shards
from eventlens.llm.similar_sets import similar_groups
from eventlens.llm.text_rules import judge_texts
from eventlens.llm.token_counts import count_tokens
from eventlens.llm.token_files import token_checksums, write_token_files
from eventlens.llm.word_tokens import tokenizer_file

WORDS = ["tree", "Ärger", "don't", "the", "12", "x-ray", "<|endoftext|>", "naïve", "house", "!!", "river", "été"]


def made_up_texts() -> dict[int, str | None]:
    chosen = random.Random(3)
    texts: dict[int, str | None] = {i: " ".join(chosen.choices(WORDS, k=chosen.randint(1, 90))) for i in range(60)}
    for i in range(60, 90):
        words = texts[i - 60].split(" ")
        words[chosen.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    return texts | {90: None, 91: "", 92: " \n\t", 93: texts[0], 94: texts[0], 95: "river " * 3000, 96: "a\n\nb  c"}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"site{i % 4}", i) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard long").repartition(3).cache()


def test_shards_share_the_mixture(docs, texts):
    rows = assign_shards(docs, 4).collect()
    sizes = Counter(row.shard for row in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(size))
    by_source = Counter((row.shard, texts_source(row.doc_id)) for row in rows)
    for source in {texts_source(i) for i in texts}:
        counts = [by_source[shard, source] for shard in range(4)]
        assert max(counts) - min(counts) <= 2
    assert assign_shards(docs.where("doc_id < 0"), 4).count() == 0


def texts_source(doc_id: int) -> int | None:
    return None if doc_id % 7 == 0 else doc_id % 4


def test_token_files_hold_the_library_ids(docs, texts, tmp_path):
    definition = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    write_token_files(docs, str(tmp_path / "ids"), definition, end_id=1)
    start = 0
    for row in sorted(token_checksums(docs.sparkSession.read.parquet(str(tmp_path / "ids"))).collect()):
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_counted_tokens_match_the_library(docs, texts):
    definition = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    rows = count_tokens(docs, definition).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_byte_bpe_round_trip(spark, docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    chosen = random.Random(8)
    # Words at the bound up to which they are folded, and far beyond it, made up for the test.
    long = {100 + n: "".join(chosen.choices("etaoinshrdluäé", k=n)) for n in (200, 255, 256, 257, 5000, 100_000)}
    long |= {90_000: "a" * 100_000, 90_001: "the" * 85 + " " + "=" * 300}
    rows = spark.createDataFrame(list(long.items()), "doc_id long, text string")
    docs, texts = docs.select("doc_id", "text").union(rows), texts | long
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in encode_and_decode(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4").tobytes()
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_plan_fills_sequences_without_overlap():
    chosen = random.Random(1)
    counts = Counter(chosen.choice([1, 7, 40, 41, 64, 100]) for _ in range(2000))
    used: dict[int, list[tuple[int, int]]] = {}
    for length, _, pieces, sequence, offset in plan_slots(counts, 100):
        for i in range(pieces):
            used.setdefault(sequence + i, []).append((offset, length))
    assert Counter(length for places in used.values() for _, length in places) == counts
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100


def test_packed_pieces_cover_all_documents(docs, texts):
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    assert {row.doc_id for row in rows} == set(texts)
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set()


def test_similar_groups_equal_all_pairs(docs, texts):
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if root == high else root for i, root in group.items()}
    rows = similar_groups(docs, percent=90, size=3).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {i: (len(sets[i]), group[i]) for i in texts}


def test_shared_lines_stay_once(spark):
    rows = [(i, f"own {i}\nrights reserved by all\n", f"s{i}") for i in range(4)] + [(9, None, None), (10, "own 1", "s1")]
    left = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert left == {0: rows[0][1], 1: "own 1\n", 2: "own 2\n", 3: "own 3\n", 9: None, 10: "own 1"}


def test_fingerprints_resist_shifts():
    chosen = random.Random(2)
    text = " ".join(str(chosen.random()) for _ in range(400))
    own = text_fingerprint(text)
    assert own == text_fingerprint(str(text))
    assert contained_share(own, text_fingerprint("put before " + text)) > 0.95
    assert 0.4 < contained_share(own, text_fingerprint(text[: len(text) // 2])) < 0.6
    assert contained_share(own, text_fingerprint("")) == 0 and contained_share("", text_fingerprint(None)) == 1


def labelled(spark) -> tuple:
    """Half prose, half words with marks; every fifth of both has no label."""
    chosen = random.Random(5)
    rows = []
    for i in range(400):
        words = ["".join(chosen.choices("aeioulnrst", k=5)) for _ in range(chosen.randint(30, 80))]
        rows.append((i, " ".join(w + "###" * (i % 4 == 0) for w in words), i % 4 != 0))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i % 5], "doc_id long, quality int")
    return docs, labels, {i: good for i, _, good in rows if i % 5 == 0}


def test_classifiers_judge_unseen_texts(spark):
    docs, labels, unseen = labelled(spark)
    accepted = {r.doc_id: r.accepted for r in score_quality(docs, labels).collect()}
    kept = {r.doc_id: r.kept for r in judge_texts(docs, labels).collect()}
    for verdict in (accepted, kept):
        assert sum(verdict[i] == good for i, good in unseen.items()) >= 0.95 * len(unseen)
    empty = labels.where(F.lit(False))
    assert score_quality(docs, empty).where("accepted").count() == judge_texts(docs, empty).where("kept").count() == 400


def test_rules_learn_from_all_labels(spark, monkeypatch):
    docs, labels, _ = labelled(spark)
    # Made-up rows that fill the table of labels beyond any small share of it.
    more = spark.range(10_000, 40_000).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("few words of text "), 6), "id").alias("text"))
    grow, seen = text_rules.grow_forest, []

    def grown(examples, good, bad):
        seen.append((examples.count(), good + bad))
        return grow(examples, good, bad)

    monkeypatch.setattr(text_rules, "grow_forest", grown)
    monkeypatch.setattr(text_rules, "failed_rules", lambda: F.lit(False))
    more_labels = more.select("doc_id", F.lit(1).cast(dict(labels.dtypes)["quality"]).alias("quality"))
    judge_texts(docs.select("doc_id", "text").union(more), labels.select("doc_id", "quality").union(more_labels))
    assert seen == [(30_000 + labels.count(),) * 2]


def test_rules_learn_from_documents_dropped_before(spark, tmp_path):
    docs, labels, unseen = labelled(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs.join(labels.where("quality = 0"), "doc_id", "left_anti")
    kept = {row.doc_id for row in corpus_pipeline.keep_regular(spark, left, str(tmp_path)).collect()}
    assert sum((i in kept) == good for i, good in unseen.items()) >= 0.95 * len(unseen)


def test_labels_are_not_joined_to_texts(spark, monkeypatch):
    docs, labels, _ = labelled(spark)
    cut, plans = text_rules.cut_lineage, {}

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return cut(df, name)

    monkeypatch.setattr(text_rules, "cut_lineage", recorded)
    judge_texts(docs, labels, examples=docs)
    joined, texts = plans["labelled-statistics"].split("MapInArrow", 1)
    assert "Join" in joined and "LeftSemi" not in texts


def test_all_unlabelled_documents_teach(spark, monkeypatch):
    docs, labels, unseen = labelled(spark)
    more = spark.range(1000, 8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("rows of text "), "id").alias("text"))
    taught_sums, taught = quality.taught_sums, []

    def sums_of_all(pool, teachers, weights, certain):
        sums = taught_sums(pool, teachers, weights, 0)
        taught.extend(view[0] for view in sums)
        return sums

    monkeypatch.setattr(quality, "taught_sums", sums_of_all)
    score_quality(docs.unionByName(more), labels)
    assert set(taught) == {7000 + len(unseen)}


def test_stages_keep_rows_without_an_id_and_one_of_repeated_rows(spark, tmp_path):
    docs, _, _ = labelled(spark)
    texts = [row.text for row in docs.where("doc_id % 4 = 1").orderBy("doc_id").limit(6).collect()]
    rows = [(i, text, "en", f"site{i}", len(text)) for i, text in enumerate(texts)]
    rows = [(None, *row[1:]) for row in rows[:2]] + rows[2:] + 3 * [rows[2]]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kinds).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id is None, row.doc_id or 0) for row in packed) == [(False, i) for i in range(2, 6)] + 2 * [(True, 0)]
