"""The dataset manifest against plain hash trees, on made-up documents."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import merkle
from marquee.llm.queries import manifest_proofs

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf its (left, right) siblings."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            other = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
            proofs[leaf].append((other, "") if place & 1 else ("", other))
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [p >> 1 for p in at]
    return nodes[0], proofs


def plain_manifest(rows):
    def leaf(row, more=0):
        values = row[0], row[3], row[2], None if row[4] is None else row[4] + more, row[1]
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        trees[lang] = own, *plain_tree([leaf(r) for r in own])
    root, tops = plain_tree([t[1] for t in trees.values()])
    found = []
    for (own, subroot, proofs), top in zip(trees.values(), tops):
        for row, proof in zip(own, proofs):
            folded = leaf(row, int(zlib.crc32(str(row[0]).encode()) % 7 == 0))
            for left, right in proof + top:
                folded = digest(left, folded, right)
            siblings = digest(*(left + right for left, right in proof + top))
            found.append((row[0], leaf(row), subroot, root, siblings, folded, folded == root))
    return sorted(found)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_plain_trees(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    langs = ["en"] * 37 + [None] * 8 + ["é", "z", "de", "de"] + [""]
    rows = [(i * 3 - 20, [None, "", "x" * i, "Zoë 漢字\n"][i % 4], lang, None if i % 5 else "web", None if i % 9 == 0 else i)
            for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, manifest_proofs(spark, str(tmp_path)).collect())) == plain_manifest(rows)


def test_odd_rows_have_valid_proofs(spark):
    schema = "id bigint, `place` string, `row` int, root string, leaf string"
    rows = [(i, None if i == 4 else "a", i, "old", digest(str(i))) for i in (None, 1, 1, 2, 4)] + [(1, "a", 1, "old", digest("1"))] * 3
    proved = merkle.prove_rows(spark.createDataFrame(rows, schema), tree="place", order="id")
    assert set(proved.columns) == {"id", "place", "row", "leaf", "subroot", "root", "proof"}
    found = proved.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1 and all(r.folded == r.root for r in found)
    assert merkle.prove_rows(spark.createDataFrame([], schema), tree="place", order="id").count() == 0


def test_missing_nodes_are_enough_and_all_needed():
    random = np.random.default_rng(2)
    for size in [*range(1, 20), 100]:
        levels, width = [], size
        while not levels or width > 1:
            width = width if not levels else width + 1 >> 1
            levels.append(width)
        for _ in range(20):
            places = set(random.integers(0, size, random.integers(1, size + 1)).tolist())
            missing = merkle.missing_nodes(places, size)
            known = {(0, p) for p in places} | set(missing)
            for level, width in enumerate(levels[:-1]):
                known |= {(level + 1, p >> 1) for at, p in list(known) if at == level
                          and ((level, p ^ 1) in known or p ^ 1 >= width)}
            assert (len(levels) - 1, 0) in known
            # none of them can be derived from leaves that are at hand
            assert not any(p >> level == place for level, place in missing for p in places)
