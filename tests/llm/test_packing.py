"""Packing: BM25 against its formula, and an exact round trip of every id."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import queries, retrieval
from quayside.llm.bm25 import CorpusStatistics, InvertedIndex, PostingLists, QueryBatch
from quayside.llm.packing import PackingConfig, pack_documents, retrieval_order
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_same_rows, load_table, collect_rows


def make_index(shard, corpus):
    with_term = np.bincount([term for doc in corpus for term in set(doc)])
    statistics = CorpusStatistics(len(corpus), sum(map(len, corpus)), with_term)
    return InvertedIndex(
        np.concatenate(shard).astype("<u2"), np.array(list(map(len, shard))), statistics
    )


def check_and_get_sequence_lengths(pieces, window):
    """Check that each sequence is gapless and fits the window, and give their lengths."""
    filled = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == filled[piece.sequence_id] and piece.length > 0
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= window
    return list(filled.values())


def unpack_documents(pieces):
    """Each document's id and token ids, from pieces that follow one another."""
    docs = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start, 4 * piece.length) == (
            docs[-1][0],
            len(docs[-1][2]),
            len(piece.ids),
        )
        docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert all(len(ids) == doc_tokens for _, doc_tokens, ids in docs)
    return [(doc_id, *ids) for doc_id, _, ids in docs]


def test_scores_follow_the_formula_with_the_statistics_of_all_shards():
    chance = random.Random(0)
    corpus = [
        [int(chance.paretovariate(0.5)) % 500 for _ in range(chance.randint(1, 40))]
        for _ in range(120)
    ]
    shard = corpus[:60]
    mean_length = sum(map(len, corpus)) / len(corpus)

    def weight(term, doc):
        n = sum(term in other for other in corpus)
        rarity = math.log(1 + (len(corpus) - n + 0.5) / (n + 0.5))
        return (
            rarity
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / mean_length))
        )

    for seed in range(0, 60, 7):
        expected = [
            sum(weight(term, doc) for term in set(shard[seed])) for doc in shard
        ]
        assert make_index(shard, corpus).scores(seed) == pytest.approx(
            expected, rel=1e-5
        )


def test_only_documents_that_cannot_reach_the_least_score_go_unscored(monkeypatch):
    monkeypatch.setattr("quayside.llm.bm25._POSTINGS_AT_ONCE", 5)
    chance = random.Random(0)
    corpus = [
        [int(chance.paretovariate(0.5)) % 500 for _ in range(chance.randint(1, 40))]
        for _ in range(300)
    ]
    lengths = np.array(list(map(len, corpus)))
    with_term = np.bincount([term for doc in corpus for term in set(doc)])
    statistics = CorpusStatistics(300, lengths.sum(), with_term)
    shard = PostingLists.of(np.arange(300), np.concatenate(corpus), lengths, statistics)
    wanted, seeds = np.arange(300) % 3 > 0, [0, 3, 6]
    scores_of = PostingLists.from_row(shard.as_row(), 0).scorer(wanted)
    batch = QueryBatch.of([np.unique(corpus[seed]) for seed in seeds])

    all_docs, all_scores = scores_of(batch, 0)
    expected = np.array(
        [make_index(corpus, corpus).scores(seed)[wanted] for seed in seeds]
    )
    assert list(all_docs) == list(
        np.flatnonzero(wanted)
    ) and all_scores == pytest.approx(expected, rel=1e-5)
    highest = all_scores.max(axis=0)
    for least in highest:
        docs, scores = scores_of(batch, least)
        assert set(all_docs[highest >= least]) <= set(docs)
        assert np.array_equal(scores, all_scores[:, np.isin(all_docs, docs)])
    too_light = wanted & (
        np.bincount(shard.docs, shard.weights) < 0.999 * highest.max()
    )
    assert too_light.any() and not too_light[scores_of(batch, highest.max())[0]].any()
    assert scores_of(batch, np.inf)[1].shape == (3, 0)


@pytest.mark.parametrize("own_least", [False, True])
def test_exact_scores_are_taken_only_of_documents_that_some_query_can_use(own_least):
    chance = random.Random(1)
    corpus = [
        [int(chance.paretovariate(0.3)) % 500 for _ in range(chance.randint(20, 60))]
        for _ in range(300)
    ]
    lengths = np.array(list(map(len, corpus)))
    with_term = np.bincount([term for doc in corpus for term in set(doc)])
    statistics = CorpusStatistics(300, lengths.sum(), with_term)
    shard = PostingLists.of(np.arange(300), np.concatenate(corpus), lengths, statistics)
    scores_of = PostingLists.from_row(shard.as_row(), 0).scorer(np.arange(300) >= 20)
    batch = QueryBatch.of([np.unique(doc) for doc in corpus[:20]])

    all_docs, all_scores = scores_of(batch, 0)
    third_best = np.sort(all_scores)[:, -3]
    least = third_best if own_least else third_best.max()
    docs, scores = scores_of(batch, least)
    usable, nearly_usable = (
        set(all_docs[(all_scores.T >= share * least).any(axis=1)])
        for share in (1, 0.999)
    )
    assert usable <= set(docs) <= nearly_usable < set(all_docs)
    assert np.array_equal(scores, all_scores[:, np.isin(all_docs, docs)])


def test_a_window_takes_its_seeds_neighbours_and_a_cut_document_seeds_the_next():
    docs = [[1, 2, 3], [8, 8, 8], [7, 7, 7], [3, 7, 9], [1, 2, 8]]
    assert retrieval_order(make_index(docs, docs), np.array([3] * 5), window=8) == [
        0,
        4,
        3,
        2,
        1,
    ]


def test_round_trip_of_odd_rows_a_hot_row_and_a_very_long_text(
    spark, encoder, encode, tiny_batches
):
    rows = (
        [(n, random_text(n % 60, n)) for n in range(200)]
        + [(500, random_text(40, 0))] * 150
        + [(501, random_text(60_000, 1))]
    )
    rows += EDGE_CASE_ROWS
    packing = PackingConfig(end_id=1, window=128, shard_tokens=4_000)
    pieces = pack_documents(make_documents_df(spark, rows), encoder, packing).collect()
    assert_same_rows(
        unpack_documents(pieces), [(n, *encode(text), 1) for n, text in rows]
    )
    n_shards = len({piece.sequence_id >> 32 for piece in pieces})
    assert (
        1 < n_shards
        and sum(length < 128 for length in check_and_get_sequence_lengths(pieces, 128))
        <= n_shards
    )

    otherwise_laid_out = make_documents_df(spark, rows[::-1], partitions=5)
    assert_same_rows(
        collect_rows(pack_documents(otherwise_laid_out, encoder, packing)),
        map(tuple, pieces),
    )


def test_documents_on_one_subject_share_a_window(spark, encoder):
    subjects = [
        "cat dog cow pig hen",
        "red blue green pink grey",
        "one two six ten five",
        "sun moon star sky rain",
    ]
    rows = [
        (n, " ".join(random.Random(n).choices(subjects[n % 4].split(), k=15)))
        for n in range(32)
    ]
    together = defaultdict(set)
    for piece in pack_documents(
        make_documents_df(spark, rows), encoder, PackingConfig(end_id=1, window=64)
    ).collect():
        together[piece.sequence_id].add(piece.doc_id % 4)
    assert [len(found) for found in together.values()] == [1] * 8


@pytest.mark.parametrize("crowded", [False, True])
def test_every_neighbour_is_the_best_unused_one_of_all_shards(
    spark, encoder, encode, monkeypatch, crowded
):
    monkeypatch.setattr("quayside.llm.packing._WINDOWS_PER_LANE", 4)
    if crowded:
        tight = {
            "_LEAST_CANDIDATES": 2,
            "_CANDIDATES_PER_LANE": 0,
            "_UNMERGED_TASKS": 0,
            "_PLACES_PER_WRITE": 40,
        }
        for name, value in tight.items():
            monkeypatch.setattr(retrieval, name, value)
    rows = [(n, random_text(8 + n % 10, n % 50, vocabulary=150)) for n in range(60)]
    docs = [[*encode(text), 1] for _, text in rows]
    pieces = pack_documents(
        make_documents_df(spark, rows),
        encoder,
        PackingConfig(end_id=1, window=100, shard_tokens=300),
    ).collect()
    assert_same_rows(
        unpack_documents(pieces), [(n, *ids) for n, ids in enumerate(docs)]
    )

    index = make_index(docs, docs)
    seed_of = {}
    seeds = {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        seed_of.setdefault(piece.doc_id, seeds.get(piece.sequence_id >> 32))
        if piece.offset == 0:
            seeds[piece.sequence_id >> 32] = piece.doc_id
    assert len(seeds) > 1

    # There must be an order of the choices in which each was the best of all that were left.
    left = {
        doc: index.scores(seed) for doc, seed in seed_of.items() if seed is not None
    }
    while best := [
        doc
        for doc, scores in left.items()
        if scores[doc] >= scores[list(left)].max() - 1e-4
    ]:
        left = {doc: scores for doc, scores in left.items() if doc not in best}
    assert not list(left)


def test_a_searching_task_gets_one_shard_at_a_time(spark, encoder, monkeypatch):
    search = retrieval._search
    sizes = []
    settings = spark.conf.getAll

    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    def watched_search(shards, *request):
        sizes[:] = [
            row.n
            for row in shards.coalesce(1).mapInArrow(count_rows, "n long").collect()
        ]
        return search(shards, *request)

    monkeypatch.setattr(retrieval, "_search", watched_search)
    docs = make_documents_df(spark, [(n, random_text(5, n)) for n in range(8)])
    assert (
        pack_documents(docs, encoder, PackingConfig(end_id=1, shard_tokens=128)).count()
        == 8
    )
    assert sizes == [1] * 4 and spark.conf.getAll == settings


def test_the_answers_for_a_seed_do_not_multiply_with_the_tasks(
    spark, encoder, monkeypatch
):
    docs = make_documents_df(
        spark, [(n, random_text(4, n, vocabulary=150)) for n in range(1200)]
    )
    to_arrow, per_seed = type(docs).toArrow, []

    def watched_to_arrow(rows):
        answers = to_arrow(rows)
        per_seed.append(
            sum(map(len, answers["found"].to_pylist())) / len(answers["seed"].unique())
        )
        return answers

    monkeypatch.setattr(type(docs), "toArrow", watched_to_arrow)
    assert (
        pack_documents(
            docs, encoder, PackingConfig(end_id=1, window=1 << 16, shard_tokens=9_600)
        ).count()
        == 1200
    )
    assert (
        max(per_seed) <= 2 * retrieval._LEAST_CANDIDATES * retrieval._CANDIDATE.itemsize
    )


def test_lanes_that_need_few_candidates_do_not_fetch_hundreds(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr("quayside.llm.packing._WINDOWS_PER_LANE", 2)
    ask, sizes = retrieval._ask, []

    def watched_ask(*request):
        found = ask(*request)
        sizes.append(max(len(positions) for positions, _ in found.values()))
        return found

    monkeypatch.setattr(retrieval, "_ask", watched_ask)
    docs = make_documents_df(spark, [(n, random_text(20, n)) for n in range(400)])
    pieces = pack_documents(
        docs, encoder, PackingConfig(end_id=1, window=128, shard_tokens=8_000)
    ).collect()
    assert len(unpack_documents(pieces)) == 400 and sizes[0] < 100


def test_small_requests_stay_within_their_bound_and_change_no_piece(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr("quayside.llm.packing._WINDOWS_PER_LANE", 2)
    docs = make_documents_df(
        spark, [(n, random_text(8 + n % 10, n % 25, vocabulary=150)) for n in range(40)]
    )
    ask, sizes = retrieval._ask, []

    def watched_ask(*request):
        found = ask(*request)
        sizes.append(sum(len(positions) for positions, _ in found.values()))
        return found

    def packed(**settings):
        for name, value in settings.items():
            monkeypatch.setattr(retrieval, name, value)
        return collect_rows(
            pack_documents(
                docs, encoder, PackingConfig(end_id=1, window=100, shard_tokens=1_000)
            )
        )

    in_one_request = packed(_LEAST_CANDIDATES=12, _CANDIDATES_PER_LANE=0)
    assert_same_rows(
        packed(_FIRST_CANDIDATES=1, _CANDIDATES_AT_ONCE=36, _ask=watched_ask),
        in_one_request,
    )
    assert max(sizes) <= 36


@pytest.mark.parametrize("unmerged_tasks", [0, 8])
def test_no_neighbour_is_lost_when_one_shard_holds_all_the_best(
    spark, encoder, monkeypatch, unmerged_tasks
):
    monkeypatch.setattr(retrieval, "_UNMERGED_TASKS", unmerged_tasks)
    docs = make_documents_df(
        spark, [(n, "sun moon" if n % 8 else "cat dog") for n in range(640)]
    )
    pieces = pack_documents(
        docs, encoder, PackingConfig(end_id=1, window=1 << 16, shard_tokens=5_120)
    ).collect()
    assert [doc_id for doc_id, *_ in unpack_documents(pieces)] == sorted(
        range(640), key=lambda n: n % 8 > 0
    )


def test_a_task_meets_its_heaviest_documents_first_and_the_order_stays(
    spark, encoder, encode, monkeypatch
):
    search = retrieval._search
    weights = defaultdict(list)

    def watched_search(shards, *request):
        for shard in (
            []
            if weights
            else shards.selectExpr("*", "input_file_name() AS stripe").collect()
        ):
            lists = PostingLists.from_row(
                pa.RecordBatch.from_pylist([shard.asDict()]), 0
            )
            weights[shard.stripe].append(np.bincount(lists.docs, lists.weights).max())
        return search(shards, *request)

    monkeypatch.setattr(retrieval, "_search", watched_search)
    rows = [(n, random_text(6 + n * 7 % 15, n, vocabulary=150)) for n in range(200)]
    docs = [[*encode(text), 1] for _, text in rows]
    lengths = np.array(list(map(len, docs)))
    packing = PackingConfig(end_id=1, window=int(lengths.sum()) // 4, shard_tokens=128)
    pieces = pack_documents(make_documents_df(spark, rows), encoder, packing).collect()
    assert [n for n, *_ in unpack_documents(pieces)] == retrieval_order(
        make_index(docs, docs), lengths, packing.window
    )
    assert max(map(len, weights.values())) > 1 and all(
        met == sorted(met, reverse=True) for met in weights.values()
    )


@pytest.mark.parametrize("heaviest_first", [True, False])
def test_shards_go_unscored_only_if_they_cannot_improve_any_candidates(
    monkeypatch, heaviest_first
):
    chance = random.Random(2)
    corpus = [
        [int(chance.paretovariate(0.3)) % 500 for _ in range(1 + (199 - n) // 3)]
        for n in range(200)
    ]
    corpus = [doc for doc in corpus for _ in range(3)]
    lengths = np.array(list(map(len, corpus)))
    with_term = np.bincount([term for doc in corpus for term in set(doc)])
    statistics = CorpusStatistics(600, lengths.sum(), with_term)

    def stored(positions):
        shard = PostingLists.of(
            positions,
            np.hstack([corpus[n] for n in positions]),
            lengths[positions],
            statistics,
        )
        return PostingLists.from_row(shard.as_row(), 0), positions % 7 > 0

    seeds, (whole, unused) = [np.unique(doc) for doc in corpus[:150:5]], stored(
        np.arange(600)
    )
    docs, scores = whole.scorer(unused)(QueryBatch.of(seeds), 0)
    scorer, scored = PostingLists.scorer, []
    monkeypatch.setattr(
        PostingLists, "scorer", lambda *given: scored.append(given) or scorer(*given)
    )
    # Copies tie at their highest possible score, and some of them lie in different shards.
    shards = [stored(positions) for positions in np.split(np.arange(600), 15)][
        :: 1 if heaviest_first else -1
    ]
    best = retrieval._search_shards(shards, seeds, np.arange(30) % 2, 2)
    found = retrieval.LAST_POSITION - np.sort(best["rank"])[:, ::-1].astype(np.uint32)
    assert np.array_equal(found, docs[np.argsort(-scores, kind="stable")[:, :2]])
    assert (len(scored) < len(shards)) == heaviest_first


def test_empty_table_and_ids_beyond_sixteen_bits(spark, encoder, encode):
    assert (
        collect_rows(
            pack_documents(
                make_documents_df(spark, []), encoder, PackingConfig(end_id=1)
            )
        )
        == []
    )
    pieces = pack_documents(
        make_documents_df(spark, [(1, "some text")]),
        encoder,
        PackingConfig(end_id=70_000),
    ).collect()
    assert unpack_documents(pieces) == [(1, *encode("some text"), 70_000)]


def test_query_covers_every_id_with_little_padding(spark, sample_dir, encode):
    left = {
        doc["doc_id"]: [*encode(doc["text"]), 1]
        for doc in load_table(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = left[piece.doc_id]
        assert piece.start + len(ids) == piece.doc_tokens
        assert piece.ids_crc32 == zlib.crc32(np.array(ids[: piece.length], "<u4"))
        del ids[: piece.length]
    assert (
        not any(left.values())
        and np.mean(check_and_get_sequence_lengths(pieces, 2048)) > 0.99 * 2048
    )
