"""Packing documents into sequences of a fixed length by swap-based local search."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.tokens import default_vocabulary, encoded
from quotelake.tables import read_table

#: A block is packed at once, in one worker's memory.
BLOCK_PIECES = 8192
BLOCK_BYTES = 48 << 20
_PAIR_REACH = 6


def next_fit_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item when they are laid down in falling size and a bin closes at the first that it can't take."""
    bins, place, fill = np.empty(len(sizes), np.int64), 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fill + size > capacity:
            place, fill = place + 1, 0
        bins[item] = place
        fill += size
    return bins


def _handfuls(sizes: Iterable[int]) -> list[tuple[int, ...]]:
    """Sizes of one item, or of two of like size, that could leave a bin with these items; the largest first."""
    ordered = sorted(sizes)
    pairs = {pair for reach in range(1, _PAIR_REACH) for pair in zip(ordered, ordered[reach:], strict=False)}
    return sorted({(size,) for size in ordered} | pairs, key=lambda taken: (-sum(taken), taken))


class _Underfull:
    """Bins with room, found by the room they would have with none, one or two of their items out."""

    def __init__(self) -> None:
        self._places: list[dict[int, dict[int, dict[tuple[int, tuple[int, ...]], None]]]] = [{}, {}, {}]
        self._rooms = [0, 0, 0]  # bit r is set while a bin would have room r

    def add(self, place: int, room: int, sizes: list[int]) -> None:
        for taken in [(), *_handfuls(sizes)] if room else []:
            count, whole = len(taken), room + sum(taken)
            self._places[count].setdefault(whole, {}).setdefault(room, {})[place, taken] = None
            self._rooms[count] |= 1 << whole

    def remove(self, place: int, room: int, sizes: list[int]) -> None:
        for taken in [(), *_handfuls(sizes)] if room else []:
            count, whole = len(taken), room + sum(taken)
            by_room = self._places[count][whole]
            del by_room[room][place, taken]
            if not by_room[room]:
                del by_room[room]
            if not by_room:
                del self._places[count][whole]
                self._rooms[count] ^= 1 << whole

    def best(self, size: int, count: int, below: int) -> tuple[int, tuple[int, ...]] | None:
        """The bin that ``size`` fills best once ``count`` items are out, and these items.

        It must become fuller than it was, and keep less room than ``below``.
        """
        left, rooms = 0, self._rooms[count] >> size
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            left, rooms = left + step, rooms >> step
            if left >= below:
                return None
            by_room = self._places[count][size + left]
            room = max(by_room)
            if room > left:
                return next(iter(by_room[room]))
            left, rooms = left + 1, rooms >> 1
        return None


def _exchange(own: list[int], room: int, others: _Underfull) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
    """What a bin gives, to which other bin, and what it takes back: a move if it can, else a swap."""
    handfuls = _handfuls(own)
    for count in range(3):
        for given in handfuls:
            if len(given) == 1 or count == 1:
                found = others.best(sum(given), count, room)
                if found:
                    return given, *found
    return None


def improve_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by local search.

    The least filled bin gives to others: it moves an item, or swaps one for a
    smaller one, one for two, or two for one, choosing what fills the other bin
    best. That bin ends up fuller than the giver was, so each exchange raises the
    sum of squared fills and the search ends. It stops at the fewest bins that
    could hold all items, or when every bin has given what it can.
    """
    held: list[dict[int, list[int]]] = [{} for _ in range(int(bins.max(initial=-1)) + 1)]  # items by size
    for item, (place, size) in enumerate(zip(bins.tolist(), sizes.tolist(), strict=True)):
        held[place].setdefault(size, []).append(item)

    def contents(place: int) -> list[int]:
        return [size for size, items in held[place].items() for _ in items[:2]]  # no exchange takes a third

    def hand_over(taken: tuple[int, ...], source: int, target: int) -> None:
        for size in taken:
            held[target].setdefault(size, []).append(held[source][size].pop())
            if not held[source][size]:
                del held[source][size]

    rooms = [capacity - sum(size * len(items) for size, items in own.items()) for own in held]
    underfull = _Underfull()
    for place, room in enumerate(rooms):
        underfull.add(place, room, contents(place))
    used, fewest = len(held), -(-int(sizes.sum()) // capacity)
    givers = [(-room, place) for place, room in enumerate(rooms)]
    heapq.heapify(givers)
    while used > fewest and givers:
        room, giver = heapq.heappop(givers)
        if room != -rooms[giver]:  # filled up since
            heapq.heappush(givers, (-rooms[giver], giver))
            continue
        underfull.remove(giver, rooms[giver], contents(giver))
        while held[giver] and (found := _exchange(contents(giver), rooms[giver], underfull)):
            given, target, back = found
            underfull.remove(target, rooms[target], contents(target))
            hand_over(given, giver, target)
            hand_over(back, target, giver)
            shift = sum(given) - sum(back)
            rooms[target] -= shift
            rooms[giver] += shift
            underfull.add(target, rooms[target], contents(target))
        if held[giver]:
            underfull.add(giver, rooms[giver], contents(giver))
        else:
            used -= 1
    improved = np.empty(len(sizes), np.int64)
    for place, own in enumerate(held):
        for items in own.values():
            improved[items] = place
    return improved


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in its bin of each item; bins have no gaps and are numbered from 0."""
    if not len(sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bins = improve_bins(sizes, next_fit_bins(sizes, capacity), capacity)
    bins = np.unique(bins, return_inverse=True)[1]
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(sizes[order])
    first = np.searchsorted(bins[order], np.arange(bins.max() + 1))
    offsets = np.empty(len(sizes), np.int64)
    offsets[order] = ends - sizes[order] - (ends - sizes[order])[first][bins[order]]
    return bins, offsets


def _packed(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, capacity: int, apart: bool = False
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's texts, cut and pack them, block by block.

    With ``apart``, a block ends where one of its documents comes again.
    """
    sequence = TaskContext.get().partitionId() << 33
    doc_ids: list = []
    pieces: list[tuple[int, int, bytes]] = []
    held = 0
    present: set = set()

    def block() -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        ids = [piece[2] for piece in pieces]
        sizes = np.array([len(one) // 4 for one in ids], np.int64)
        bins, offsets = pack_sizes(sizes, capacity)
        for at in range(0, len(ids), 2048):
            part = slice(at, at + 2048)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids[part], id_type),
                    pa.array([piece[0] for piece in pieces[part]], pa.int32()),
                    pa.array([piece[1] for piece in pieces[part]], pa.int64()),
                    pa.array(sizes[part]),
                    pa.array(ids[part], pa.binary()),
                    pa.array(bins[part] + sequence),
                    pa.array(offsets[part]),
                ],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )
        sequence += int(bins.max()) + 1 if len(bins) else 0
        doc_ids.clear()
        pieces.clear()
        present.clear()

    id_type = pa.int64()
    for batch in batches:
        id_type = batch.schema.field(0).type
        texts = (text.as_py() for text in batch.column(1))
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(texts, vocabulary, end_id), strict=True):
            if apart:
                document = doc_id, hash(ids)
                if document in present:
                    yield from block()
                    held = 0
                present.add(document)
            total = len(ids) // 4
            first = total % capacity or capacity
            cuts = [0, *range(first, total + 1, capacity)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                doc_ids.append(doc_id)
                pieces.append((piece, start, ids[4 * start : 4 * end]))
                held += 4 * (end - start)
                if len(pieces) >= BLOCK_PIECES or held >= BLOCK_BYTES:
                    yield from block()
                    held = 0
    yield from block()


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 0,
    capacity: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
    order: Sequence[Column] = (),
) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity`` ids.

    A document is its text's ids and the end id. Only documents longer than a
    sequence are cut: full pieces but for the first, which may be shorter.
    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` in that sequence.

    Documents are dealt to tasks by a hash and packed in its order, in blocks of
    thousands of pieces. So each block holds long and short documents as the whole
    input does, however that is sorted. In each, a local search starts from a plain
    arrangement and empties sequences by moves and swaps. The order of the input is
    not kept.

    With ``order``, documents are dealt by ranges of these columns instead, and blocks
    follow them: ``sequence_id`` rises from block to block, so training in its order
    keeps the given one but for the places inside a block. A document that comes
    again never shares a sequence with itself.

    A null text counts as empty and takes one place, for its end id. Repeated
    rows and repeated or null ids are packed like any others; an empty table
    gives no rows. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    # the text counts too, as many documents may share an id or have none
    places = {f"deal{i}": column for i, column in enumerate(order)} or {"deal0": F.xxhash64(doc_id, text)}
    named = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), *[column.alias(name) for name, column in places.items()]
    )
    dealt = (named.repartitionByRange(*places) if order else named.repartition(*places)).sortWithinPartitions(*places)
    apart = bool(order)
    return dealt.drop(*places).mapInArrow(
        lambda batches: _packed(batches, vocabulary, end_id, capacity, apart),
        f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the documents table lies when packed into 2048-token sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
