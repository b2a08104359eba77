import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stargauge.execution import create_local_df
from stargauge.llm import queries
from stargauge.llm.buckets import build_rare_shingle_buckets
from stargauge.llm.components import connected_components
from stargauge.llm.near_duplicates import find_near_duplicate_groups
from stargauge.llm.signatures import MinHash, posterior_tail_probabilities
from tests.llm import made_up


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = made_up.lower_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force_duplicate_groups(rows: list[dict], shingle_size: int) -> Counter:
    shingle_sets = [shingles(row["text"], shingle_size) for row in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            groups[a] != groups[b]
            and n_shared
            and 100 * n_shared
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    min_doc_ids = {}
    for row, group in zip(rows, groups):
        if row["doc_id"] is not None:
            min_doc_ids[group] = min(
                row["doc_id"], min_doc_ids.get(group, row["doc_id"])
            )
    return Counter(
        (
            row["doc_id"],
            len(shingle_set),
            min_doc_ids.get(group),
            row["doc_id"] == min_doc_ids.get(group),
        )
        for row, shingle_set, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force_on_sample_and_edge_case_rows(
    spark, corpus, corpus_dir, new_work_folders
):
    actual = Counter(queries.near_duplicates(spark, corpus_dir).collect())
    assert (
        actual == brute_force_duplicate_groups(corpus, 4)
        and len(new_work_folders()) == 1
    )


@pytest.mark.parametrize("crowded_blocks", [1, 1000])
def test_finds_all_duplicates_in_regrouped_or_multi_tile_buckets(spark, crowded_blocks):
    rng = random.Random(1)
    base_text = made_up.prose(1, 150)
    passage = made_up.prose(2, 60)
    borderline = [
        apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(120)
    ]
    shared_passage_texts = [
        f"{passage} {made_up.prose(100 + n, rng.randint(3, 30))}" for n in range(80)
    ]
    edit_chain = [made_up.prose(3, 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    words = [f"w{n}" for n in range(105)]
    at_threshold = [" ".join(words[:84]), " ".join(words[:104])]
    below_threshold = [
        " ".join(words[:83]).replace("w", "v"),
        " ".join(words[:104]).replace("w", "v"),
    ]
    texts = [
        *borderline,
        *shared_passage_texts,
        *edit_chain,
        *at_threshold,
        *below_threshold,
        *[borderline[0]] * 100,
    ]
    rows = made_up.make_rows(rng.sample(texts, len(texts)))
    docs = made_up.make_documents_df(spark, rows)
    actual = find_near_duplicate_groups(
        docs, block_weight=15_000, crowded_blocks=crowded_blocks
    ).collect()
    assert Counter(actual) == brute_force_duplicate_groups(rows, 5)
    assert 20 < sum(row.kept for row in actual) < 200


def test_rare_shingle_buckets_exclude_texts_that_only_share_a_passage(spark):
    passage = made_up.prose(2, 100)
    texts = [
        f"{passage} own{n} {made_up.prose(100 + n, 14 + n % 30)}" for n in range(300)
    ]
    texts.append(texts[7] + " again")
    rows = [
        {"node": n, "n_shingles": len(shingles(text, 5)), "text": text}
        for n, text in enumerate(texts)
    ]
    nodes = create_local_df(spark, rows, "node long, n_shingles long, text string")
    assert {
        row.node for row in build_rare_shingle_buckets(nodes, MinHash()).collect()
    } == {7, 300}


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_posterior_matches_numerical_integration():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (10, 22, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert posterior_tail_probabilities(0.8, 32)[matches] == pytest.approx(
            expected, rel=1e-4
        )


@pytest.mark.parametrize(("n_shared", "n_surviving"), [(80, 2000), (50, 0)])
def test_retains_pairs_at_threshold_and_prunes_dissimilar_pairs(n_shared, n_surviving):
    minhash = MinHash()
    n_exclusive = (100 - n_shared) // 2
    unions = np.random.default_rng(0).integers(2**63, size=(2000, 100), dtype=np.uint64)
    signatures = minhash.signatures(
        [*unions[:, n_exclusive:], *unions[:, :-n_exclusive]]
    )
    left = np.arange(2000)
    assert (signatures[left] == signatures[left + 2000]).mean() == pytest.approx(
        n_shared / 100, abs=0.01
    )
    assert len(minhash.survivors(signatures, left, left + 2000)) == n_surviving


def test_path_and_star_graphs_form_two_connected_components(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(100, 400)),
        (500, 500),
    ]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert sorted(connected_components(edges_df).collect()) == expected
