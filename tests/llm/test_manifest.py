"""The corpus manifest, compared with a hash tree built in plain Python."""

import random
import zlib
from hashlib import sha256

import pytest

from tunelens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, tree int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]])


def _tree(leaves):
    """The top, and for each leaf its siblings level by level."""
    paths, below, nodes = [[] for _ in leaves], [[n] for n in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(x, min(x + 3, len(nodes))) for x in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    paths[leaf].append(("".join(nodes[x] for x in run if x < own), "".join(nodes[x] for x in run if x > own)))
        below, nodes = [[x for own in run for x in below[own]] for run in runs], [_hash(*[nodes[x] for x in run]) for run in runs]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_tree([_leaf(r) for r in own])))
    root, upper = _tree([x[1] for x in trees])
    return sorted(
        (str(r[0]), _leaf(r), subroot, root, [list(x) for x in path + above])
        for (own, subroot, paths), above in zip(trees, upper) for r, path in zip(own, paths)
    )


def _rows(rng):
    """Made-up documents: sources of one to 130 rows, nulls, repeated ids and rows."""
    sizes = {"a": 130, "b": 1, "é": 27, "B": 28, None: 4, "": 3, "-": 2, "z": 82}
    rows = [(n, s, rng.choice(["en", None]), rng.choice([n, None]), rng.choice(["x\ny", "", None, "ü" * n]), "n", 1)
            for n, s in enumerate(s for s, size in sizes.items() for _ in range(size))]
    rows += [rows[5], rows[5], (None, "a", None, None, "t", "n", 1), (None, "a", None, None, "t", "n", 1), (rows[9][0], "a", "fr", 1, "u", "n", 1)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_plain_tree(spark, levels):
    rows = _rows(random.Random(levels))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.corpus_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], levels=levels)
    got = sorted((str(x.doc_id), x.leaf, x.subroot, x.root, [[y.before, y.after] for y in x.siblings]) for x in found.collect())
    assert got == _expected(rows)
    assert found.filter(manifest.folded(found["leaf"], found["siblings"]) != found["root"]).count() == 0


def test_lone_document_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "en", 1, "t", "n", 1)], SCHEMA)
    row = manifest.corpus_manifest(docs, ["text"]).first()
    assert row.leaf == row.subroot == row.root == _hash("1:t") and row.siblings == []
    assert manifest.corpus_manifest(docs.limit(0), ["text"]).count() == 0


def test_changed_texts_are_noticed(spark, scratch_dir):
    rows = [(n, "s", "en", 3, "a\nb" if n % 3 else "ab", "n", 1) for n in range(50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    for row in manifest.document_manifest(spark, scratch_dir).collect():
        assert row.verified == (zlib.crc32(str(row.doc_id).encode()) % 2 == 1 or row.doc_id % 3 == 0) == (row.folded_root == row.root)
