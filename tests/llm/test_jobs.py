"""The operators on small made-up tables with odd rows, against brute force."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import exact_duplicates, importance, language, mixing, near_duplicates, nearest, packing, quotations, sharding, token_files
from quotelake.session import run_dir

WORDS = [f"word{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, _hash string, size string"


def _documents() -> list[tuple]:
    """Invented texts: copies, near copies, repeated ids and rows, nulls, and one long text."""
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(WORDS, 60)) for _ in range(40)]
    near = texts[0].rsplit(" ", 2)[0] + " other words"
    texts += [texts[0], texts[0], texts[1], near, None, "", " ", "few words", "few words", " ".join(WORDS * 30)]
    rows = [(i, text, "en", f"s{i % 3}" if i % 7 else None, "x", None) for i, text in enumerate(texts)]
    return [*rows, rows[3], (3, "same id", None, "s1", None, None), (None, texts[2], "en", None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_copies(docs, none):
    groups = defaultdict(list)
    for row in _documents():
        groups[row[1] or ""].append(row[0])
    found = exact_duplicates.find_copies(docs).collect()
    assert len(found) == len(_documents())
    kept = defaultdict(int)
    for row in found:
        ids = groups[row.text or ""]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        kept[row.text or ""] += row.kept
    assert set(kept.values()) == {1}
    assert exact_duplicates.find_copies(none).count() == 0


def test_near_duplicates(docs, none):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(row[0], shingles(row[1])) for row in _documents()]
    links = sorted(
        (str(a), sum(1 for j, (_, y) in enumerate(rows) if i != j and x and len(x & y) >= 0.8 * len(x | y)))
        for i, (a, x) in enumerate(rows)
    )
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((str(row.doc_id), row.links) for row in found) == links
    assert {row.class_id for row in found if row.doc_id in (0, 40, 41, 43)} == {0}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row["_hash"] for row in kept.select("_hash").distinct().collect()} == {"x", None}
    assert kept.count() == sum(row.kept for row in found)
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_rows_without_words_stay_when_near_copies_go(spark):
    rows = [(1, None), (1, None), (2, " "), (2, " "), (None, ""), (3, "the same five words here"), (3, "the same five words here")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:6])


def test_packing_keeps_every_token(docs, none):
    pieces = packing.pack_documents(docs, vocabulary(), capacity=128).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 128
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    assert (pieces[pieces.piece == 0].start == 0).all()
    assert (pieces.piece == 0).sum() == len(_documents())
    assert packing.pack_documents(none, vocabulary()).count() == 0


def test_packing_fills_sequences_of_sorted_documents(spark):
    # made-up texts: the long ones lie in other partitions than the short ones that fit beside them
    rows = [(i, "word " * (70 if i < 600 else 20)) for i in range(1200)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary(), capacity=100).toPandas()
    assert len(pieces) == 1200
    assert pieces.sequence_id.nunique() <= 1.05 * 600


def test_shards_are_even_and_gapless(docs, none):
    found = sharding.shuffle_into_shards(docs, "doc_id", shards=4).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["count"] == sizes["max"] + 1).all() and (sizes["count"] == sizes["nunique"]).all()
    assert sharding.shuffle_into_shards(none, "doc_id").count() == 0


def test_token_files_hold_documents_in_order(spark, docs, none):
    manifest = token_files.write_token_files(docs, run_dir(spark, "test"), vocabulary(), 2)
    found = token_files.read_token_files(manifest).toPandas().sort_values("start")
    assert len(found) == len(_documents())
    assert (found.start == found.n_tokens.cumsum() - found.n_tokens).all()
    assert found.doc_id.dropna().is_monotonic_increasing and found.doc_id[:2].isna().all()
    empty = token_files.write_token_files(none, run_dir(spark, "test"), vocabulary(), 2)
    assert token_files.read_token_files(empty).count() == 0


def test_mix_meets_its_targets(docs, none):
    found = mixing.training_positions(docs, mixing.word_count(F.col("text"))).toPandas()
    assert len(found) == len(_documents())
    assert (found.taken <= 3 * found["size"]).all()
    assert set(found["_hash"].dropna()) == {"x"}
    sources = found.fillna({"source": "-"}).groupby("source").agg({"taken": "sum", "target": "first", "size": "max"})
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()
    assert abs(sources.target.sum() - found["size"].sum()) < 1e-6
    ordered = mixing.in_training_order(mixing.training_positions(docs, mixing.word_count(F.col("text")))).toPandas()
    assert ordered.position.is_monotonic_increasing and ordered["size"].sum() == found.taken.sum()
    assert mixing.training_positions(none, F.lit(1)).count() == 0


def test_mixed_rows_are_whole_and_in_order(docs, none):
    targets = mixing.training_positions(docs, mixing.word_count(F.col("text"))).groupby("source").agg(F.first("target"), F.max("size"))
    mixed = mixing.mixed_documents(docs, mixing.word_count(F.col("text")))
    assert mixed.columns == docs.columns
    rows, whole = [tuple(row) for row in mixed.collect()], Counter(_documents())
    assert all(0 < times <= 3 * whole[row] for row, times in Counter(rows).items())
    for source, target, longest in targets.collect():
        assert abs(sum(len(row[1].split()) for row in rows if row[3] == source) - target) <= longest / 2 + 1
    assert mixing.mixed_documents(none, F.lit(1)).count() == 0


def test_packing_can_follow_an_order(spark):
    # made-up texts; every document comes three times, as the mix repeats those of small sources
    rows = [(i % 500, f"text {i % 500} " * (1 + i % 500 % 9), i) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(5)
    pieces = packing.pack_documents(docs, vocabulary(), capacity=64, order=[F.col("place")]).toPandas()
    assert len(pieces) == 1500 and not pieces.duplicated(["doc_id", "sequence_id"]).any()
    rounds = pieces.sort_values("sequence_id").groupby("doc_id").sequence_id.rank().astype(int)
    assert pieces.groupby(rounds).sequence_id.agg(["min", "max"]).stack().is_monotonic_increasing
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / 64 + 8


def test_schedules_are_inverted(spark):
    share = mixing.Share(1, ((0.0, 0.0), (0.5, 2.0), (1.0, 1.0)))
    times = spark.range(101).select(mixing._time_of(F.col("id") / 100, F.lit(0), (share,)).alias("t")).toPandas().t.to_numpy()
    area = np.where(times < 0.5, 2 * times**2, 0.5 + 2 * (times - 0.5) - (times - 0.5) ** 2)
    assert np.allclose(area / 1.25, np.arange(101) / 100)


def test_quality_sample_drops_what_looks_bad(spark, none):
    good = [(i, " ".join(np.random.default_rng(i).choice(WORDS, 50)), 1) for i in range(200)]
    bad = [(i, "### $$$ " * 40, 0) for i in range(200, 260)]
    rows = spark.createDataFrame([*good, *bad, (None, None, None), (260, "", None)], "doc_id long, text string, quality int")
    kept = {row.doc_id for row in importance.select_quality(rows.drop("quality"), rows.select("doc_id", "quality")).collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(200, 260))
    assert importance.select_quality(none, rows).count() == 0
    assert importance.select_quality(rows, rows.filter("quality = 0")).count() == rows.count()


def test_quality_model_learns_from_every_good_document(spark, monkeypatch):
    fit, learned = importance.fit_weights, []

    def counting(docs, good, *names):
        learned.append(good.count())
        return fit(docs, good, *names)

    monkeypatch.setattr(importance, "fit_weights", counting)
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    assert importance.select_quality(docs, docs.select("doc_id", F.lit(1).alias("quality"))).count() == 40_000
    assert 29_000 < learned[0] < 31_000  # three quarters; the others set the sample's size


def test_kth_largest(spark):
    values = [0.5, -3e5, 7.0, 7.0, 7.0, 1e-9, 2e-9, 9e4]
    column = spark.createDataFrame([(v,) for v in values], "v double")
    assert [importance.kth_largest(column, k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_languages_are_told_apart(spark, none):
    texts = {"aa": "the thing and that other one ", "bb": "für größere schöne Häuser über "}
    rows = [(i, text * (1 + i % 9), lang) for i in range(60) for lang, text in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit_languages(frame)
    odd = spark.createDataFrame([(1, None, None), (2, "12 !", None)], frame.schema)
    found = language.identify_languages(frame.unionByName(odd), network).collect()
    assert all(row.lang_pred == (row.lang or "und") and 0 <= row.score <= 1 for row in found)
    assert language.fit_languages(none) is None
    assert language.identify_languages(none, network).count() == 0


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), k=5).toPandas()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 300, 20):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(300), -scores.round(9)))[:5]
        own = found[found.query_id == query].sort_values("rank")
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, scores[own.vec_id])
    assert hits >= 0.95 * 75
    assert nearest.nearest_neighbours(frame.limit(0), frame, k=5).count() == 0


def test_replies_are_linked_by_their_quotes(spark):
    # made-up mail
    mail = [
        ("a", 1, "Shall we meet?\nOn Monday."),
        ("b", 2, "Yes.\n\nOn that day, A wrote:\n> Shall we MEET?\n> On Monday."),
        ("c", 3, "Fine\n> Yes.\n> > Shall we meet?"),
        ("d", 4, "Shall we meet?"),
        ("e", 5, ">> On Monday.\nLate answer"),
        ("f", 6, None),
        (None, 7, "nobody"),
        ("b", 8, "repeated id"),
    ]
    frame = spark.createDataFrame(mail, "id string, at long, text string").withColumn("at", F.timestamp_seconds("at"))
    rows = quotations.build_conversations(frame, "id", "at").collect()
    assert [(r.conversation, r.depth, r.id, r.parent, r.text) for r in rows] == [
        ("a", 0, "a", None, "Shall we meet?\nOn Monday."),
        ("a", 1, "b", "a", "Yes."),
        ("a", 1, "e", "a", "Late answer"),
        ("a", 2, "c", "b", "Fine"),
        ("d", 0, "d", None, "Shall we meet?"),
        ("f", 0, "f", None, None),
    ]
    assert quotations.build_conversations(frame.limit(0), "id", "at").count() == 0


def _parents(spark, mail: list[tuple]) -> dict:
    frame = spark.createDataFrame(mail, "id string, at long, text string").withColumn("at", F.timestamp_seconds("at"))
    return {row.id: row.parent for row in quotations.build_conversations(frame, "id", "at").collect()}


def test_overlapping_threads_stay_apart(spark):
    # made-up mail: two threads that share greetings, signatures and short answers
    parents = _parents(spark, [
        ("a", 1, "Hi all\nShip it Tuesday\nThanks, Ann"),
        ("b", 2, "Hi all\nLunch?\nThanks, Ann"),
        ("whole", 3, "Will do\n> Hi all\n> Ship it Tuesday\n> Thanks, Ann"),
        ("between", 4, "> Hi all\nHello\n> Ship it Tuesday\nSure\n> Thanks, Ann"),
        ("part", 5, "Which one?\n> Ship it Tuesday\n> Thanks, Ann"),
        ("yes-a", 6, "Yes.\n\n> Hi all\n> Ship it Tuesday\n> Thanks, Ann"),
        ("yes-b", 7, "Yes.\n\n> Hi all\n> Lunch?\n> Thanks, Ann"),
        ("after-yes-a", 8, "Good\n> Yes.\n>\n> > Hi all\n> > Ship it Tuesday\n> > Thanks, Ann"),
    ])
    assert parents == {
        "a": None, "b": None, "whole": "a", "between": "a", "part": "a", "yes-a": "a", "yes-b": "b", "after-yes-a": "yes-a",
    }


def test_all_close_sets_of_a_large_bucket_meet(spark, monkeypatch):
    """Made-up bucket: sets 0 to 19 are near copies of the first, every later one is close to its partner alone."""
    monkeypatch.setattr(near_duplicates, "SMALL", 4)
    kinds = [0] * 20 + [1 + i // 2 for i in range(20)]
    tokens = [(i, np.full(near_duplicates.TOKENS, kind, np.uint32).tobytes()) for i, kind in enumerate(kinds)]
    sets = spark.createDataFrame(tokens, "id long, tokens binary")
    large = sets.select("id", F.lit(7).cast("long").alias("path"), F.lit(len(kinds)).cast("long").alias("count"))
    buckets = defaultdict(set)
    for row in near_duplicates._large_meetings(large, sets, run_dir(spark, "large-bucket")).collect():
        buckets[row.path].add(row.id)
    assert all(any({i, i + 1} <= ids for ids in buckets.values()) for i in range(20, 40, 2))
    assert all(any({0, i} <= ids for ids in buckets.values()) for i in range(20))
    assert max(map(len, buckets.values())) < len(kinds)
