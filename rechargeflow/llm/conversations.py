"""The prefix trie of conversations, from vertical bitmaps.

A node of the trie is a distinct sequence of first turns. Conversations are
dealt into shards by ranges of their ids. Within a shard, every (position,
turn) has a bitset of the conversations that have this turn there. A depth-first
walk intersects a node's bitset with these postings, which gives its children,
their sizes and the conversations that end at the node. What the shards found is
then added up by node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.groups import sorted_groups

#: Ids per shard, and so the most bits of a bitset.
SHARD_IDS = 2000
ROOT = bytes(16)
WORDS = r"[^\x20\x09-\x0D]+"


def hash_turns(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(``conv_id``, ``place``, ``token``, ``words``) of every turn.

    ``place`` counts a conversation's turns from 0 in the order of ``turn_col``,
    null first; turns with the same value stand in the order of their hashes.
    ``token`` is a hash of role and text, null counting as empty, and ``words``
    the number of words in the text, separated by ASCII white space.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    token = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = df.select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("_turn"),
        token.alias("token"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
    ).where("conv_id is not null")
    place = F.expr("row_number() over (partition by conv_id order by _turn asc nulls first, token) - 1")
    return rows.withColumn("place", place.cast("long")).select("conv_id", "place", "token", "words")


def _walk(shard: int, table: pa.Table) -> Iterator[tuple]:
    """The shard's nodes, each once, outermost first.

    ``table`` is sorted by conversation and place; a row without a token stands for
    a conversation that may have no turns.
    """
    ids: list[int] = []
    turns: list[list[bytes]] = []
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    words: dict[bytes, int] = {}
    for conv, token, n in zip(*(table[c].to_pylist() for c in ("conv_id", "token", "words"))):
        if not ids or conv != ids[-1]:
            ids.append(conv)
            turns.append([])
        if token is not None:
            postings[len(turns[-1]), token] |= 1 << (len(ids) - 1)
            turns[-1].append(token)
            words[token] = n
    stack = [((1 << len(ids)) - 1, 0, ROOT, None, 0)]
    while stack:
        members, depth, node, parent, n_words = stack.pop()
        first, count = (members & -members).bit_length() - 1, members.bit_count()
        left, ends, grown = members, [], False
        while left:
            lowest = (left & -left).bit_length() - 1
            if len(turns[lowest]) == depth:
                ends.append(ids[lowest])
                left &= left - 1
                continue
            token = turns[lowest][depth]
            child = left & postings[depth, token]
            left ^= child
            grown = True
            stack.append((child, depth + 1, hashlib.blake2b(node + token, digest_size=16).digest(), node, words[token]))
        yield shard, node, parent, depth, n_words, ids[first], count, grown, ",".join(map(str, ends)) or None


_PART = pa.schema([("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
                   ("words", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("grown", pa.bool_()),
                   ("ends", pa.string())])
_WHOLE = pa.schema([*list(_PART)[:-2], pa.field("leaf", pa.bool_()), pa.field("ends_sha256", pa.string()),
                    pa.field("owned", pa.bool_())])
_SUMS = pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("ends_sha256", pa.string()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])
_TYPES = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean", pa.string(): "string"}
_FLUSH = 50_000


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_TYPES[f.type]}" for f in schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _FLUSH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for table in sorted_groups(batches, ["shard"]):
            yield from _walk(table["shard"][0].as_py(), table)

    return _batches(rows(), _PART)


def _merge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join what the shards know of each node; rows are sorted by node and shard.

    Every shard gets its row back with the node's whole figures. The shard of
    the smallest conversation owns the node. End lists are hashed as they pass.
    """

    def rows() -> Iterator[tuple]:
        node = digest = None
        shards: list[int] = []

        def finished() -> Iterator[tuple]:
            sha = digest.hexdigest()
            for n, shard in enumerate(shards):
                yield shard, node, parent, depth, words, conv, count, not grown, sha, n == 0

        for b in batches:
            for shard, key, above, at, n_words, first, n, more, ends in zip(*(c.to_pylist() for c in b.columns)):
                if key != node:
                    if node is not None:
                        yield from finished()
                    node, parent, depth, words, conv = key, above, at, n_words, first
                    count, grown, digest, shards, ended = 0, False, hashlib.sha256(), [], False
                count, grown = count + n, grown or more
                shards.append(shard)
                if ends is not None:
                    digest.update((("," if ended else "") + ends).encode())
                    ended = True
        if node is not None:
            yield from finished()

    return _batches(rows(), _WHOLE)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children, leaves and saved words below each of a shard's nodes, counting the nodes it owns."""

    def rows() -> Iterator[tuple]:
        for table in sorted_groups(batches, ["shard"]):
            nodes = list(zip(*(table[f.name].to_pylist() for f in _WHOLE)))
            convs = {r[1]: r[5] for r in nodes}
            sums = {r[1]: [0, 0, 0] for r in nodes}
            for _, node, parent, depth, words, conv, count, leaf, sha, owned in sorted(nodes, key=lambda r: -r[3]):
                below = sums[node]
                if owned:
                    below[1] += leaf
                    below[2] += (count - 1) * words
                if parent is not None:
                    above = sums[parent]
                    above[0] += owned
                    above[1] += below[1]
                    above[2] += below[2]
                yield node, conv, depth, convs.get(parent), count, sha, *below

    return _batches(rows(), _SUMS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has the columns of ``hash_turns``; ``conversations`` may name further
    ids (``conv_id``) that count also if they have no turns. A node is named by
    its depth and ``conv_id``, the smallest conversation that starts with it.
    ``n_convs`` counts these, ``n_children`` the nodes right below, ``n_leaves``
    the childless nodes in its subtree, itself included, and ``saved_tokens`` the words that need
    not be read again when each node of the subtree is read once.
    ``ends_sha256`` is the hash of the ids that end here, ascending and joined
    by commas. Without any conversation there are no rows.

    A node that many shards share costs each of them one row. One
    conversation's hashes must fit into a task, whatever their number.
    """
    rows = turns.select("conv_id", "place", "token", "words")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = rows.withColumn("shard", F.floor(F.col("conv_id") / SHARD_IDS))
    dealt = rows.repartition("shard").sortWithinPartitions("shard", "conv_id", "place")
    parts = dealt.mapInArrow(_shard_nodes, _ddl(_PART))
    merged = parts.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_merge_nodes, _ddl(_WHOLE))
    sums = merged.repartition("shard").sortWithinPartitions("shard").mapInArrow(_add_up, _ddl(_SUMS))
    same = ["conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256"]
    totals = ["n_children", "n_leaves", "saved_tokens"]
    whole = sums.groupBy("node", *same).agg(*[F.sum(c).alias(c) for c in totals])
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", *totals, "ends_sha256")
