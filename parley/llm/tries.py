"""The prefix trie of conversations: which openings they share, and what a
cache of shared openings would save.

Equal conversations are counted first. The different ones are sorted, so that
each partition (a shard) holds neighbouring branches of the trie. Totals of
subtrees are then passed from children to parents by time-forward processing:
nodes are sorted from the deepest level up, and a queue hands every node what
its children sent. Only the nodes on a shard's first and last branch can
reach into other shards; they pass their totals on in a second round.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize

# Messages that a queue keeps in memory before it writes them out.
QUEUE_ROWS = 500_000
ROOT = b""
# Above every id: stands for "no conversation yet" where the smallest is sought.
NO_CONV = 2**63 - 1
_NODE = "shard int, node binary, parent binary, depth long, open boolean, length long"
_TOTALS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` in memory. The
    others wait in sorted runs in the task's temporary space, which is gone
    with the task and made again by its next attempt."""

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit = limit
        self._waiting: list[tuple] = []
        self._heads: list[tuple] = []  # the next item of each run, with the run's number
        self._runs: list = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._waiting, item)
        if len(self._waiting) > self.limit:
            run = tempfile.TemporaryFile()
            for waiting in sorted(self._waiting):
                pickle.dump(waiting, run)
            run.seek(0)
            self._waiting = []
            self._runs.append(run)
            self._next_of(len(self._runs) - 1)

    def _next_of(self, number: int) -> None:
        try:
            heapq.heappush(self._heads, (pickle.load(self._runs[number]), number))
        except EOFError:
            self._runs[number].close()

    def first(self) -> tuple | None:
        fronts = [*self._waiting[:1], *(head for head, _ in self._heads[:1])]
        return min(fronts, default=None)

    def pop(self) -> tuple:
        item = self.first()
        if self._waiting and self._waiting[0] == item:
            return heapq.heappop(self._waiting)
        _, number = heapq.heappop(self._heads)
        self._next_of(number)
        return item


def turn_digest(role: Column, text: Column) -> Column:
    """128 bits that tell (role, text) pairs apart."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def _frames(rows: Iterable[tuple], schema: str, size: int = 10_000) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in schema.split(", ")]
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pd.DataFrame(batch, columns=names)
            batch = []
    yield pd.DataFrame(batch, columns=names)


def _equal_conversations(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """One row for each run of equal ``path``; its ids go through the digest one by one."""
    path = None
    for frame in frames:
        for key, turns, lengths, conv_id in frame.itertuples(index=False):
            if key != path:
                if path is not None:
                    yield (*kept, count, digest.hexdigest())
                path, count, digest, kept = key, 0, hashlib.sha256(), (list(turns), list(lengths), conv_id)
            digest.update(f"{',' if count else ''}{conv_id}".encode())
            count += 1
    if path is not None:
        yield (*kept, count, digest.hexdigest())


def _branches(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """The nodes of a shard's sorted conversations. A node is given out when
    the branches leave it; ``open`` marks those that other shards may share."""
    nothing = (NO_CONV, 0, hashlib.sha256().hexdigest())
    branch: list[list] = []
    before: list[bytes] = []
    for frame in frames:
        for shard, turns, lengths, *own in frame.itertuples(index=False):
            turns, first = list(turns), not branch
            if first:
                branch = [[shard, ROOT, None, 0, True, 0, *nothing]]
            shared = next((i for i, (a, b) in enumerate(zip(before, turns)) if a != b), min(len(before), len(turns)))
            while len(branch) > shared + 1:
                yield tuple(branch.pop())
            for depth in range(shared, len(turns)):
                parent = branch[-1][1]
                node = hashlib.md5(parent + turns[depth]).digest()
                branch.append([shard, node, parent, depth + 1, first, lengths[depth], *nothing])
            branch[-1][6:] = own
            before = turns
    for node in branch:
        node[4] = True
        yield tuple(node)


def _with_totals(nodes: Iterable[tuple], whole: bool, limit: int) -> Iterator[tuple]:
    """Time-forward processing of nodes sorted from the deepest level up, and
    by ``node`` within a level.

    Each node adds what its children sent to what it brings itself and, unless
    it is open, sends the sum to its parent. ``whole``: no node is open any more.
    """
    queue = SpillingQueue(limit)
    for shard, node, parent, depth, is_open, length, conv_id, n_convs, n_children, n_leaves, saved, ends in nodes:
        while (message := queue.first()) and message[:2] == (-depth, node):
            _, _, child_conv, child_convs, child_leaves, child_saved = queue.pop()
            conv_id, n_convs, n_children = min(conv_id, child_conv), n_convs + child_convs, n_children + 1
            n_leaves, saved = n_leaves + child_leaves, saved + child_saved
        if whole or not is_open:
            n_leaves = n_leaves or 1
            saved += (n_convs - 1) * length
            if parent is not None:
                queue.push((1 - depth, parent, conv_id, n_convs, n_leaves, saved))
        yield shard, node, parent, depth, is_open, length, conv_id, n_convs, n_children, n_leaves, saved, ends


def _pass_totals(nodes: DataFrame, whole: bool, limit: int) -> DataFrame:
    """Sort each partition's nodes and pass their totals up."""
    schema = f"{_NODE}, {_TOTALS}"

    def run(frames):
        # Lists of Python numbers, which can't overflow as sums grow.
        rows = (row for frame in frames for row in zip(*(frame[name].tolist() for name in frame)))
        return _frames(_with_totals(rows, whole, limit), schema)

    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInPandas(run, schema)


def conversation_trie(conversations: DataFrame, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """One row for every different opening of ``conversations``: rows of
    ``conv_id`` (each once, not null) and ``turns``, an array of (``digest``,
    ``length``) in order, see :func:`turn_digest`. An empty array is a
    conversation too; without conversations there are no rows.

    Returns ``node``, ``depth`` (0 for the root, the empty opening),
    ``conv_id`` (the smallest of the members, which begin with the opening),
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, or the node itself), ``saved_tokens``
    (length of all turns below and here that repeat an earlier member's) and
    ``ends_sha256`` of the comma-joined ids of members that end here.

    Equal conversations meet in one task, which reads them as a stream.
    """
    digests, lengths = F.col("turns.digest").alias("digests"), F.col("turns.length").alias("lengths")
    path = F.md5(F.array_join(F.transform("turns.digest", F.hex), "")).alias("path")
    different = "digests array<binary>, lengths array<long>, conv_id long, n_convs long, ends_sha256 string"
    paths = materialize(
        conversations.select(path, digests, lengths, F.col("conv_id").cast("long")).repartition("path").sortWithinPartitions("path", "conv_id")
        .mapInPandas(lambda frames: _frames(_equal_conversations(frames), different), different))

    nodes_schema = f"{_NODE}, conv_id long, n_convs long, ends_sha256 string"
    shards = (paths.repartitionByRange("digests").sortWithinPartitions("digests")
              .select(F.spark_partition_id().alias("shard"), "digests", "lengths", "conv_id", "n_convs", "ends_sha256"))
    nodes = shards.mapInPandas(lambda frames: _frames(_branches(frames), nodes_schema), nodes_schema)
    zero = F.lit(0).cast("long")
    columns = [part.split()[0] for part in f"{_NODE}, {_TOTALS}".split(", ")]
    nodes = nodes.withColumns({"n_children": zero, "n_leaves": zero, "saved_tokens": zero}).select(*columns)
    nodes = materialize(_pass_totals(nodes, False, queue_rows))

    # Nodes that shards share: at most two branches of each shard.
    shared = nodes.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("length").alias("length"),
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max_by("ends_sha256", F.col("ends_sha256") != hashlib.sha256().hexdigest()).alias("ends_sha256"))
    shared = shared.withColumns({"shard": F.lit(-1), "open": F.lit(True)}).select(*columns).repartition(1)
    shared = materialize(_pass_totals(shared, True, queue_rows))

    # Children find their parent within their shard, so a node with very many has them in many tasks.
    parents = nodes.where("not open").select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).union(
        nodes.where("open").select("shard", "node").join(shared.select("node", "conv_id"), "node").select("shard", "node", "conv_id"))
    inner = nodes.where("not open").join(parents, ["shard", "parent"])
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = ["node", "depth", "conv_id", "parent_conv_id", *columns[7:]]
    return inner.select(*result).union(shared.join(above, "parent", "left").select(*result))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``number`` from 1, ``digest`` and ``length`` (code points)
    of every turn, in the order of ``turn`` (null first), then role and text.

    A null role or text is empty; turns without ``conv_id`` are left out.
    """
    plain = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    return plain.select("conv_id", number.alias("number"), turn_digest(F.col("role"), F.col("text")).alias("digest"),
                        F.length("text").cast("long").alias("length"))
