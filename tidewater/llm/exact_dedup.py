"""Exact duplicates: compressed tries that compare whole texts byte by byte and keep one owner for each.

Texts are dealt to partitions by length and content hash, and each partition
inserts its texts into a Patricia trie, whose terminal nodes hold the owner of
a text and the number of its copies.  The same tries first combine the copies
inside every input partition, so a text that makes up a third of all rows
moves once per task.  A trie that outgrows its memory gives up its heaviest
subtrees; the texts of those go through another pass over more partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.grouping import BATCH_BYTES, beside_hot_keys, stored, text_batches
from tidewater.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
TRIE_BYTES = 64_000_000       # memory of one trie
PARTITION_BYTES = 16_000_000  # text that a partition gets, before copies are combined
NODE_BYTES = 300              # memory of a node besides its label


class Node:
    __slots__ = ("label", "below", "owner", "spilled")

    def __init__(self, label: bytes):
        self.label, self.below, self.owner, self.spilled = label, {}, None, False


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes ``label`` shares with ``text`` from ``at`` on, given that they differ somewhere."""
    same, step = 0, 16
    while step:
        if label[same:same + step] == text[at + same:at + same + step]:
            same, step = same + step, step * 2
        else:
            step //= 2
    return min(same, len(label), len(text) - at)


class TextTrie:
    """Owners and counts of texts in a compressed trie that spills subtrees beyond ``limit`` bytes.

    In a ``final`` trie a spilled prefix stays marked, and texts that reach it
    later are refused, so every text is either wholly inside or wholly outside.
    """

    def __init__(self, limit: int, final: bool):
        self.root, self.limit, self.final, self.size, self.texts = Node(b""), limit, final, 0, 0

    def insert(self, text: bytes, rank: tuple, count: int) -> bool:
        """Add ``count`` copies, of which the best has ``rank`` (smaller is better); False if refused."""
        node, at = self.root, 0
        while at < len(text) and not node.spilled:
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(text) - at + NODE_BYTES
            elif not text.startswith(child.label, at):
                same = shared_length(child.label, text, at)
                upper = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                self.size += NODE_BYTES
                child = upper
            at += len(child.label)
            node = child
        if node.spilled:
            return False
        if node.owner is None:
            node.owner = (rank, count)
            self.texts += 1
        else:
            node.owner = (min(node.owner[0], rank), node.owner[1] + count)
        return True

    def terminals(self, node: Node, above: bytes = b"") -> Iterator[tuple]:
        """(text, rank, count) of every text at or below ``node``, whose parent spells ``above``."""
        waiting = [(node, above)]
        while waiting:
            node, above = waiting.pop()
            text = above + node.label
            if node.owner is not None:
                yield text, *node.owner
            waiting.extend((child, text) for child in node.below.values())

    def weight(self) -> dict[int, int]:
        """Bytes of the subtree under every node, by the node's ``id``."""
        order, found = [self.root], {}
        for node in order:
            order.extend(node.below.values())
        for node in reversed(order):
            found[id(node)] = len(node.label) + NODE_BYTES + sum(found[id(child)] for child in node.below.values())
        return found

    def spill(self) -> Iterator[tuple]:
        """Give up heavy subtrees until half the limit is left; a single text always stays."""
        while self.size > self.limit / 2 and self.texts > 1:
            weight = self.weight()
            parent, above = self.root, b""
            while True:
                branches = {first: node for first, node in parent.below.items() if not node.spilled}
                first = max(branches, key=lambda b: weight[id(branches[b])])
                node = branches[first]
                if weight[id(node)] <= self.size / 2 or not any(not n.spilled for n in node.below.values()):
                    break
                parent, above = node, above + node.label
            for found in self.terminals(node, above):
                self.texts -= 1
                yield found
            self.size -= weight[id(node)]
            if self.final:
                node.below, node.owner, node.spilled = {}, None, True
                self.size += len(node.label) + NODE_BYTES
                if not self.texts:
                    return
            else:
                del parent.below[first]


def combine(entries: DataFrame, final: bool, limit: int) -> DataFrame:
    """One trie per partition: its texts with the best row and the count of their copies.

    ``spilled`` texts may have copies elsewhere and still need combining; a
    trie that isn't ``final`` marks all of its texts so.
    """
    fields = pa.schema([("text", pa.binary()), ("n_chars", pa.int64()),
                        ("id", pa.int64() if dict(entries.dtypes)["id"] == "bigint" else pa.string()),
                        ("copies", pa.int64()), ("spilled", pa.bool_())])

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows, held = TextTrie(limit, final), [], 0

        def entry(text: bytes, rank: tuple, count: int, spilled: bool) -> dict:
            return {"text": text, "n_chars": -rank[0], "id": rank[2], "copies": count, "spilled": spilled}

        def results() -> Iterator[dict]:
            for batch in batches:
                for text, chars, key, count in zip(*(batch[c].to_pylist() for c in ("text", "n_chars", "id", "copies"))):
                    rank = (-chars, key is None, key)
                    if not trie.insert(text, rank, count):
                        yield entry(text, rank, count, True)
                    elif trie.size > limit:
                        yield from (entry(*found, True) for found in trie.spill())
            yield from (entry(*found, not final) for found in trie.terminals(trie.root))

        for row in results():
            rows.append(row)
            held += len(row["text"]) + 100
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, fields)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, fields)

    return entries.mapInArrow(tries, f"text binary, n_chars long, id {dict(entries.dtypes)['id']}, copies long, "
                                     "spilled boolean")


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per different text: ``text_sha256``, ``keep_id``, ``keep_chars`` and ``group_size``.

    The owner of a text is the row with the most characters before white space
    was deleted, then the smallest id; a null id comes last.
    """
    text = F.col(text_col)
    entries = text_batches(docs).select(
        without_white_space(text).cast("binary").alias("text"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
        F.col(id_col).alias("id"), F.lit(1).cast("long").alias("copies"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(size // PARTITION_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism)
    digest = F.sha2("text", 256)
    done, waiting = None, combine(entries, False, trie_bytes)
    while True:
        dealt = waiting.select("text", "n_chars", "id", "copies").repartition(
            parts, F.octet_length("text"), F.xxhash64("text"))
        passed = stored(combine(dealt, True, trie_bytes).select(
            F.when(F.col("spilled"), F.col("text")).alias("text"), "n_chars", "id", "copies", "spilled",
            digest.alias("text_sha256")), "text-owners")
        found = passed.filter("NOT spilled").select(
            "text_sha256", F.col("id").alias("keep_id"), F.col("n_chars").alias("keep_chars"),
            F.col("copies").alias("group_size"))
        done = found if done is None else done.union(found)
        waiting, parts = passed.filter("spilled"), parts * 4
        if waiting.isEmpty():
            return done


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Per row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical once ASCII white space is deleted;
    a null text counts as empty, and all empty ones are equal.  ``keep_id`` is
    the row of a group that stays: the one with the most characters, then the
    smallest id (null last).  Rows that repeat both id and text can't be told
    apart and are all ``kept``.  Ids are of type long or string.  Other
    columns are left out, so their names don't matter.
    """
    owners = text_owners(docs, id_col, text_col, trie_bytes)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
                       F.sha2(without_white_space(text), 256).alias("text_sha256"))
    best = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return rows.join(beside_hot_keys(owners), "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size", best.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_copies(read_table(spark, base_dir, "documents"))
