"""Near copies of texts: a set similarity join by chosen paths, with every link confirmed.

A text is the set of its word shingles. Texts with the same set form one class
and only classes are compared, in three steps:

1. Trees. Each tree deals the classes to ever smaller nodes: a node picks one of
   the classes' minwise tokens and those with the same value stay together,
   which similar sets do with a chance equal to their similarity. Nodes of few
   classes are compared in full, by the share of equal tokens. In a larger node
   all are compared with one of them. If some differ from it, the node is parted
   further, in several independent ways, so that about as many trees hold a
   similar pair at every depth and hardly any pair is always parted.
2. Loose groups. What is alike by these estimates, whose margin for error lets
   through more than the real links, is joined to connected groups.
3. Links. In each group the full sets are compared with that of one member.
   Members linked to it are connected already; only the others are compared
   with the whole group, in blocks of bounded size. So a large group of near
   copies costs one comparison a member, and no link that joins texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sensorlake.llm.words import blocks, find_words, mix, sequence_keys, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
TREES = 20
TOKENS = 64
#: Sets as similar as SIMILARITY have this share of equal tokens but for one pair in a thousand.
TOKEN_SHARE = 0.64
#: Classes in a node that is compared in full, levels between two looks at the nodes' sizes, and the last level.
NODE_SIZE = 48
LEVELS = 3
LAST_LEVEL = 12
#: So many classes that differ from the one in the middle are compared with their whole node, in blocks of NODE_BLOCK.
FEW_UNLIKE = 1024
NODE_BLOCK = 4096
#: Ways in which a large node is parted: a pair of similarity 0.8 stays together over LEVELS levels in half of them.
BRANCHES = 2
BLOCK_SIZE = 256
_FACTORS = np.random.Generator(np.random.PCG64(17)).integers(0, 2**32, (2, TOKENS), np.uint32) | np.array([[1], [0]], np.uint32)


def shingle_sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, sorted, and where each text's begin.

    A text with fewer words than a shingle has them all as its only one.
    """
    words = find_words(*text_bytes(batch.column("text")), lower=True)
    count = np.diff(words.first)
    size = np.minimum(count, shingle)
    text, key = [], []
    for n in np.unique(size[size > 0]).tolist():
        of = np.flatnonzero(size == n)
        runs = count[of] - n + 1
        at = np.repeat(words.first[of] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        text.append(np.repeat(of, runs))
        key.append(sequence_keys(words.key, n)[at])
    if not text:
        return np.empty(0, np.uint64), np.zeros(batch.num_rows + 1, np.int64)
    text, key = np.concatenate(text), np.concatenate(key)
    order = np.lexsort([key, text])
    text, key = text[order], key[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])]
    return key[new], np.searchsorted(text[new], np.arange(batch.num_rows + 1))


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """`doc_id, text_key, n_shingles, set_key, tokens`: each text's set in short; null key and tokens without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            key, first = shingle_sets(batch, shingle)
            size = np.diff(first)
            some = np.flatnonzero(size)
            tokens = np.zeros((batch.num_rows, TOKENS), np.uint16)
            set_key = np.zeros(batch.num_rows, np.uint64)
            if len(some):
                set_key[some] = mix(np.add.reduceat(mix(key + np.uint64(1)), first[some]))
                short = (key >> np.uint64(32)).astype(np.uint32)
                for i, (factor, term) in enumerate(_FACTORS.T):
                    least = np.minimum.reduceat(short * factor + term, first[some])
                    tokens[some, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            none = size == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size), pa.array(set_key.view(np.int64), mask=none),
                 pa.array([row.tobytes() for row in tokens], pa.binary(), mask=none)],
                ["doc_id", "text_key", "n_shingles", "set_key", "tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(sign, f"doc_id {id_type}, text_key long, n_shingles long, set_key long, tokens binary")


def _branch(rows: DataFrame, levels: int) -> DataFrame:
    """Take `node, set_key, tokens` some levels down: each node picks the token by which it parts its classes."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy().view(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
            for _ in range(levels):
                pick = (mix(node) % np.uint64(TOKENS)).astype(np.int64)
                node = mix(node * np.uint64(0x9E3779B97F4A7C15) + tokens[np.arange(len(tokens)), pick] + np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("set_key")], ["node", "set_key"])

    return rows.select("node", "set_key", "tokens").mapInArrow(branch, "node long, set_key long")


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `n` vertices, the least one that the edges `a`-`b` connect it with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_nodes(rows: DataFrame) -> DataFrame:
    """`src, dst` that connect the classes alike by their tokens within each small node (`node, set_key, tokens`).

    Each is connected with the least key it is joined to, so that most trees give the same edges.
    """

    def alike(batch: pa.Table) -> pa.RecordBatch:
        node, key = batch.column("node").to_numpy(), batch.column("set_key").to_numpy()
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
        edges = [np.empty((0, 2), np.int64)]
        for step in range(1, len(node)):
            at = np.flatnonzero(node[step:] == node[:-step])
            if not len(at):
                break
            at = at[(tokens[at] == tokens[at + step]).mean(1) >= TOKEN_SHARE]
            edges.append(np.stack([at, at + step], 1))
        first = joined(len(node), *np.concatenate(edges).T)
        at = np.flatnonzero(first != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(key[at]), pa.array(key[first[at]])], ["src", "dst"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last node of a batch may go on in the next
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            node = table.column("node").to_numpy()
            whole = int(np.searchsorted(node, node[-1]))
            if whole:
                yield alike(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None:
            yield alike(held)

    by_node = rows.select("node", "set_key", "tokens").repartition("node").sortWithinPartitions("node", "set_key")
    return by_node.mapInArrow(compare, "src long, dst long")


@F.arrow_udf(BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two classes are alike by their tokens."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, TOKENS) for x in (a, b))
    return pa.array((a == b).mean(1) >= TOKEN_SHARE)


def _compare_unlike(rows: DataFrame) -> DataFrame:
    """`src, dst` that connect the classes not `alike` with the middle of their node with all that are alike to them.

    `rows` has `node, set_key, alike, size, tokens`. A node's classes are dealt to
    blocks, and each of those not alike goes to all blocks of its node.
    """
    blocks = F.ceil(F.col("size") / NODE_BLOCK)
    whole = rows.select("node", "set_key", "tokens", F.lit(False).alias("other"), F.pmod(F.xxhash64("set_key"), blocks).alias("block"))
    others = rows.where("not alike").select(
        "node", "set_key", "tokens", F.lit(True).alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")
    )

    def compare(block: pa.Table) -> pa.Table:
        key, other = block.column("set_key").to_numpy(), block.column("other").to_numpy()
        tokens = np.frombuffer(b"".join(block.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
        members, edges = np.flatnonzero(~other), [np.empty((0, 2), np.int64)]
        for i in np.flatnonzero(other):
            to = members[(tokens[members] == tokens[i]).mean(1) >= TOKEN_SHARE]
            edges.append(np.stack([np.full(len(to), i), to], 1))
        leader = joined(len(key), *np.concatenate(edges).T)
        at = np.flatnonzero(key != key[leader])
        return pa.table({"src": key[at], "dst": key[leader[at]]})

    return whole.unionByName(others).groupBy("node", "block").applyInArrow(compare, "src long, dst long")


def _loose_edges(classes: DataFrame, trees: int) -> DataFrame:
    """`src, dst` that connect all classes which may be linked, and some more."""
    roots = classes.withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(trees)))).withColumn("node", F.xxhash64("node"))
    found, level = None, 0
    while True:
        rows, level = _branch(roots, LEVELS), level + LEVELS
        nearest = F.min(F.col("set_key").bitwiseXOR(F.col("node")))  # another one in every node that holds the same classes
        sizes = rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("size"), F.min("set_key").alias("least"), nearest.bitwiseXOR(F.col("node")).alias("centre")
        )
        rows = rows.join(sizes.where("size > 1"), "node").checkpoint()
        small = _compare_nodes(rows.where(F.col("size") <= NODE_SIZE).join(classes, "set_key"))
        found = small if found is None else found.unionByName(small)
        large = rows.where(F.col("size") > NODE_SIZE)
        if large.isEmpty():
            return found.distinct()
        if level >= LAST_LEVEL:  # alike in so many tokens that nearly all are near copies
            same = large.where("set_key <> least").select(F.col("set_key").alias("src"), F.col("least").alias("dst"))
            return found.unionByName(same).distinct()
        centres = large.where("set_key = centre").join(classes, "set_key").select("node", F.col("tokens").alias("centre_tokens"))
        compared = large.join(centres, "node").join(classes, "set_key").select(
            "node", "set_key", _alike("tokens", "centre_tokens").alias("alike")
        ).checkpoint()
        # those alike are connected by the least of them, so that most nodes give the same edges
        nodes = compared.groupBy("node").agg(
            F.min(F.when(F.col("alike"), F.col("set_key"))).alias("least"), F.count_if(~F.col("alike")).alias("unlike"), F.count(F.lit(1)).alias("size")
        )
        compared = compared.join(nodes, "node")
        same = compared.where("alike and set_key <> least").select(F.col("set_key").alias("src"), F.col("least").alias("dst"))
        few = compared.where((F.col("unlike") > 0) & (F.col("unlike") <= FEW_UNLIKE)).join(classes, "set_key")
        found = found.unionByName(same.distinct()).unionByName(_compare_unlike(few))
        ways = compared.where(F.col("unlike") > FEW_UNLIKE).select("set_key", "node", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("way"))
        if ways.isEmpty():
            return found.distinct()
        roots = ways.select("set_key", F.xxhash64("node", "way").alias("node")).join(classes, "set_key")


def _groups(edges: DataFrame) -> DataFrame:
    """`set_key, group` of the connected groups that the edges `src`-`dst` form.

    In each round every vertex joins its least neighbour, and that one's
    choice; joined vertices become one and edges within it go. So the edges get few
    soon, whatever the groups' sizes.
    """
    edges, found = edges.where("src <> dst").distinct().checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        chosen = both.groupBy("src").agg(F.min("dst").alias("dst")).select("src", F.least("src", "dst").alias("to"))
        onward = chosen.select(F.col("src").alias("to"), F.col("to").alias("next"))
        chosen = chosen.join(onward, "to").select("src", F.col("next").alias("to")).checkpoint()
        if found is None:
            found = chosen.select(F.col("src").alias("set_key"), F.col("to").alias("group"))
        else:
            moved = chosen.select(F.col("src").alias("group"), "to")
            found = found.join(moved, "group", "left").select("set_key", F.coalesce("to", "group").alias("group")).checkpoint()
        ends = edges.join(chosen, "src").select(F.col("to").alias("a"), F.col("dst").alias("src")).join(chosen, "src")
        edges = ends.where("a <> to").select(F.least("a", "to").alias("src"), F.greatest("a", "to").alias("dst")).distinct().checkpoint()
        if edges.isEmpty():
            return found


def _sets(docs: DataFrame, members: DataFrame, shingle: int) -> DataFrame:
    """`group, set_key, shingles`: the full set of each class in `members` (`group, set_key, doc_id, text_key`)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            key, first = shingle_sets(batch, shingle)
            sets = pa.array([key[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("set_key"), sets], ["group", "set_key", "shingles"])

    texts = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
    rows = texts.join(members, (texts.hash == members.text_key) & texts.id.eqNullSafe(members.doc_id))
    sets = rows.select("group", "set_key", "text").mapInArrow(build, "group long, set_key long, shingles binary")
    return sets.dropDuplicates(["set_key"])


def _linked(common: np.ndarray, a: np.ndarray | int, b: np.ndarray | int, similarity: int) -> np.ndarray:
    return 100 * common >= similarity * (a + b - common)


def _confirmed(sets: DataFrame, similarity: int) -> DataFrame:
    """`src, dst` that connect the classes of each group as the links between their full sets do."""
    sizes = sets.groupBy("group").agg(F.min("set_key").alias("centre"), F.count(F.lit(1)).alias("members"))
    centres = sizes.join(sets.select(F.col("set_key").alias("centre"), F.col("shingles").alias("centre_shingles")), "centre")

    @F.arrow_udf("boolean")
    def is_linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            out.append(bool(_linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), similarity)))
        return pa.array(out, pa.bool_())

    compared = sets.join(centres, "group").select(
        "group", "set_key", "centre", "members", is_linked("shingles", "centre_shingles").alias("linked")
    ).checkpoint()
    star = compared.where("linked and set_key <> centre").select(F.col("set_key").alias("src"), F.col("centre").alias("dst"))

    others = compared.where("not linked").groupBy("group").agg(F.count(F.lit(1)).alias("others"))
    parts = compared.join(others, "group").select(
        "group", "set_key", "linked", F.ceil(F.col("members") / BLOCK_SIZE).alias("a_parts"), F.ceil(F.col("others") / BLOCK_SIZE).alias("b_parts")
    )
    part = lambda n: F.pmod(F.xxhash64("set_key"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    whole = parts.select("group", "set_key", F.lit(False).alias("other"), part("a_parts").alias("a"), every("b_parts").alias("b"))
    rest = parts.where("not linked").select("group", "set_key", F.lit(True).alias("other"), part("b_parts").alias("b"), every("a_parts").alias("a"))

    def compare(block: pa.Table) -> pa.Table:
        other = block.column("other").to_numpy()
        key, size = block.column("set_key").to_numpy(), np.array([len(s.as_buffer()) // 8 for s in block.column("shingles")])
        values = np.frombuffer(b"".join(block.column("shingles").to_pylist()), np.uint64)
        first = np.r_[0, np.cumsum(size)]
        members = np.flatnonzero(~other)
        in_members = np.repeat(~other, size)
        all_values, starts = values[in_members], np.r_[0, np.cumsum(size[members])[:-1]]
        pairs = []
        for i in np.flatnonzero(other):
            own = values[first[i] : first[i + 1]]
            place = np.minimum(np.searchsorted(own, all_values), len(own) - 1)
            common = np.add.reduceat((own[place] == all_values).astype(np.int64), starts)
            to = members[_linked(common, size[i], size[members], similarity)]
            pairs.append(np.stack([np.full(len(to), i), to], 1))
        if not pairs or not len(members):
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        leader = joined(len(key), *np.concatenate(pairs).T)
        at = np.flatnonzero(key != key[leader])
        return pa.table({"src": key[at], "dst": key[leader[at]]})

    pairs = whole.unionByName(rest).join(sets.select("set_key", "shingles"), "set_key")
    return star.unionByName(pairs.groupBy("group", "a", "b").applyInArrow(compare, "src long, dst long"))


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY, trees: int = TREES) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept, text_key` for every row of `docs` (`doc_id, text`).

    Two texts are linked when their sets' common part is at least `similarity`
    per cent of their union, with A-Z in lower case and words as runs between
    ASCII white space. `component_id` is the least id that links lead to, the
    document's own included; the document with that id is kept. A null or empty
    text has no shingles and is linked with nothing. Rows without an id are kept
    only where no text linked to them has one. `text_key` is Spark's 64-bit hash of
    the text, which tells rows apart that share an id. Other columns are not read.
    """
    signed = _signed(docs, shingle).checkpoint()
    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("one"), F.first("tokens").alias("tokens")
    ).checkpoint()
    groups = _groups(_loose_edges(classes.select("set_key", "tokens"), trees))
    members = groups.join(classes, "set_key").select("group", "set_key", "one.doc_id", "one.text_key")
    sets = _sets(docs, members, shingle).checkpoint()
    linked = _groups(_confirmed(sets, similarity))
    in_group = classes.select("set_key", "least_id").join(linked, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    least = in_group.groupBy("group").agg(F.min("least_id").alias("component_id"))
    found = in_group.join(least, "group").select("set_key", "component_id")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key"
    )


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of `docs`, with all their columns, less those that `near_copies` doesn't keep."""
    found = near_copies(docs, shingle, similarity).where("not kept").select(F.col("doc_id").alias("id"), "text_key")
    same = docs.doc_id.eqNullSafe(found.id) & F.xxhash64(docs.text).eqNullSafe(found.text_key)
    return docs.join(found, same, "left_anti")
