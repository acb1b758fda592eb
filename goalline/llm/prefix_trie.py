"""Shared beginnings of conversations, counted in flat node tables.

Every distinct sequence of first turns is a node of one trie.  Conversations are
dealt to shards of neighbouring ids.  A shard lists the distinct digests of its
prefixes and gives each its own slot by a minimal perfect hash, which is checked
against the stored digests.  Counts are scattered into flat arrays by slot and summed
towards the root through an array of parent slots, the deepest nodes first.

Shards meet only where they share a node: once to agree on its members and on the
shard that counts it, once to add up what each found below it.  A beginning that most
conversations share thus costs one row per shard, not one per conversation.

Turns with equal numbers follow their role, then the beginning of their text and its
digest.  Null roles and texts are empty; rows without a conversation are left out.
Texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Conversations that may share the first turns of the first of them.
FAMILY = 20
# Neighbouring ids of a shard; a multiple of the family.
SHARD_IDS = 2000
# Characters of a text that decide the order of turns with equal numbers.
TIE_CHARS = 64

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"


def turn_digests(conversations: DataFrame) -> DataFrame:
    """One row per turn: what its order depends on, a digest of role and text, and the number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return conversations.where("conv_id is not null").select(
        F.expr(f"(conv_id - pmod(conv_id, {SHARD_IDS})) div {SHARD_IDS}").alias("shard"),
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.substring(text, 1, TIE_CHARS).alias("beginning"),
        F.unhex(F.sha2(content, 256)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )


def rebuilt(turns: dict[int, list[int]]) -> Iterator[tuple[int, list[int]]]:
    """Every conversation with its first turns taken from the first of its family.

    ``turns`` lists the row numbers of every conversation.  How many turns are taken,
    none to three, depends on a checksum of the id.
    """
    for conv_id, own in turns.items():
        taken = zlib.crc32(str(conv_id).encode()) % 4
        yield conv_id, turns.get(conv_id - conv_id % FAMILY, [])[:taken] + own[taken:]


class SlotTable:
    """A minimal perfect hash: every one of ``n`` distinct digests has its own slot from 0 to n - 1.

    On each level, digests that meet no other at their place get the next free slots;
    the rest go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` has two unsigned 64-bit numbers per row, no row twice."""
        self.levels: list[np.ndarray] = []
        self.digests = np.empty_like(digests)
        left, used = digests, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + used, -1)
            self.levels.append(slots)
            settled = alone[places]
            self.digests[slots[places[settled]]] = left[settled]
            left, used = left[~settled], used + int(settled.sum())

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level)) * (digests[:, 1] | np.uint64(1))
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of every digest; an error if one isn't in the table."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            here = slots[self._places(digests, level, len(slots))]
            found = np.where(found < 0, here, found)
        if (found < 0).any() or (self.digests[found] != digests).any():
            raise ValueError("a digest is not in the table")
        return found


def towards_root(values: np.ndarray, parents: np.ndarray, depths: np.ndarray, merge: np.ufunc) -> None:
    """Merge the value of every node into its parent's, the deepest nodes first."""
    order = np.argsort(-depths, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        if len(nodes) and depths[nodes[0]] > 0:
            merge.at(values, parents[nodes], values[nodes])


NODES = (
    "shard long, slot int, parent_slot int, depth long, digest binary, words long,"
    " members long, first_member long, longest long, ends string"
)


def _shard_nodes(turns: pa.Table) -> pa.Table:
    """The nodes of one shard with the members that it knows."""
    order = [(name, "ascending") for name in ("conv_id", "turn", "role", "beginning", "content")]
    turns = turns.take(pa.compute.sort_indices(turns, sort_keys=order, null_placement="at_start"))
    contents, counted = turns.column("content").to_pylist(), turns.column("words").to_pylist()
    rows: dict[int, list[int]] = {}
    for row, conv_id in enumerate(turns.column("conv_id").to_pylist()):
        rows.setdefault(conv_id, []).append(row)

    digests, before, depths, words, ends = [ROOT], [0], [0], [0], {}
    for conv_id, path in rebuilt(rows):
        prefix, place = ROOT, 0
        for depth, row in enumerate(path, 1):
            prefix = hashlib.blake2b(prefix + contents[row], digest_size=16).digest()
            digests.append(prefix)
            before.append(place)
            depths.append(depth)
            words.append(counted[row])
            place = len(digests) - 1
        ends[conv_id] = place

    prefixes = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    table = SlotTable(np.unique(prefixes, axis=0))
    slots, n = table.slots(prefixes), len(table.digests)
    parents, depth, word_counts = (np.zeros(n, dtype=np.int64) for _ in range(3))
    parents[slots], depth[slots], word_counts[slots] = slots[before], depths, words

    conv_ids = np.array(list(ends), dtype=np.int64)
    last = slots[list(ends.values())]
    members, longest = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    first = np.full(n, np.iinfo(np.int64).max)
    np.add.at(members, last, 1)
    np.minimum.at(first, last, conv_ids)
    np.maximum.at(longest, last, depth[last])
    for values, merge in ((members, np.add), (first, np.minimum), (longest, np.maximum)):
        towards_root(values, parents, depth, merge)
    ending: list[list[str]] = [[] for _ in range(n)]
    for conv_id, slot in zip(conv_ids.tolist(), last.tolist()):
        ending[slot].append(str(conv_id))
    return pa.table(
        {
            "shard": pa.array([turns.column("shard")[0].as_py()] * n, pa.int64()),
            "slot": pa.array(np.arange(n), pa.int32()),
            "parent_slot": pa.array(parents, pa.int32()),
            "depth": depth,
            "digest": pa.array([d.tobytes() for d in table.digests], pa.binary()),
            "words": word_counts,
            "members": members,
            "first_member": first,
            "longest": longest,
            "ends": [",".join(own) or None for own in ending],
        }
    )


COUNTED = (
    "shard long, digest binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends string"
)


def _shard_totals(nodes: pa.Table) -> pa.Table:
    """What the nodes that this shard counts add to themselves and to all nodes above them."""
    nodes = nodes.sort_by("slot")
    column = {name: nodes.column(name).to_numpy() for name in ("depth", "parent_slot", "words", "n_convs", "conv_id", "longest")}
    depths, parents = column["depth"], column["parent_slot"]
    counts = nodes.column("first_member").to_numpy() == column["conv_id"]
    leaves = (counts & (column["longest"] == depths)).astype(np.int64)
    saved = np.where(counts, (column["n_convs"] - 1) * column["words"], 0)
    children = np.zeros(len(depths), dtype=np.int64)
    np.add.at(children, parents[counts & (depths > 0)], 1)
    for values in (leaves, saved):
        towards_root(values, parents, depths, np.add)
    found = {
        "parent_conv_id": pa.array(column["conv_id"][parents], mask=depths == 0),
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
    }
    names = [field.split()[0] for field in COUNTED.split(",")]
    return pa.table({name: found[name] if name in found else nodes.column(name) for name in names})


TRIE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, ends_sha256 string"
)
_SUMMED = ("n_children", "n_leaves", "saved_tokens")


def _joined_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its rows of all shards, which follow each other in the order of shards."""
    names = [field.split()[0] for field in TRIE.split(",")]
    node, ends, done = None, None, []

    def closed() -> dict:
        return node | {"ends_sha256": ends.hexdigest()}

    for batch in batches:
        for row in batch.to_pylist():
            if node and node["digest"] == row["digest"]:
                for name in _SUMMED:
                    node[name] += row[name]
            else:
                if node:
                    done.append(closed())
                node, ends, any_ends = row, hashlib.sha256(), False
            if row["ends"]:
                ends.update(("," * any_ends + row["ends"]).encode())
                any_ends = True
        if done:
            yield pa.RecordBatch.from_pydict({name: [row[name] for row in done] for name in names}, schema=_TRIE)
            done = []
    if node:
        yield pa.RecordBatch.from_pydict({name: [closed()[name]] for name in names}, schema=_TRIE)


_TRIE = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in TRIE.split(","))])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations, each named by its smallest member and depth.

    ``n_leaves`` and ``saved_tokens`` cover the node and all below it: childless nodes,
    and the words that need no second pass if every shared turn is processed once.
    ``ends_sha256`` digests the ids of the conversations that end here.  A
    conversation left without turns belongs to the root alone; an empty table has no
    nodes.
    """
    nodes = turn_digests(conversations).groupBy("shard").applyInArrow(_shard_nodes, NODES)
    same = Window.partitionBy("digest")
    agreed = nodes.withColumns(
        {
            "n_convs": F.sum("members").over(same),
            "conv_id": F.min("first_member").over(same),
            "longest": F.max("longest").over(same),
        }
    )
    totals = agreed.groupBy("shard").applyInArrow(_shard_totals, COUNTED)
    return totals.repartition("digest").sortWithinPartitions("digest", "shard").mapInArrow(_joined_shards, TRIE)
