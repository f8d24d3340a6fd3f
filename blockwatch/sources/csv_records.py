"""Records of CSV files that many tasks read at once, with line breaks inside quoted fields.

Spark hands a large file to its tasks in blocks of whole lines. Whether a block starts inside a quoted field depends on all text
before it. So each block first tells how it ends in either case, and the answers are chained per file. Then each
block puts its own records together, and the few that cross a border are joined from their parts. Where no field
has a line break, the lines are the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A whole field (RFC 4180; a quote inside an unquoted field is plain text), and the rest of a line after the start of a quoted one.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_FROM_FIELD = re.compile(f"{_FIELD}(?:,{_FIELD})*+")
_FROM_INSIDE = re.compile(f'(?:[^"]++|"")*+"[^,]*+(?:,{_FIELD})*+')

_PARTS = "file_name string, block_start long, line string, part string"
_BLOCK_COLUMNS = ["file_name", "block_start", "first_line", "from_outside", "from_inside", "breaks"]
_BLOCKS = "file_name string, block_start long, first_line string, from_outside boolean, from_inside boolean, breaks boolean"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, given whether it starts in one."""
    whole = (_FROM_INSIDE if inside else _FROM_FIELD).match(line)
    return whole is None or whole.end() < len(line)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The rows of each block in a batch; a task reads one block after the other."""
    starts, names = batch.column("block_start").to_numpy(), batch.column("file_name").dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero(np.append(True, (starts[1:] != starts[:-1]) | (names[1:] != names[:-1]))) if len(starts) else []
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        yield (batch.column("file_name")[a].as_py(), int(starts[a])), batch.slice(a, b - a)


def _block_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block its first line, whether it ends inside a field if it starts outside and if it starts inside, and whether one of its lines ends inside a field in the first case."""
    first_lines: dict[tuple[str, int], pa.Array] = {}
    ends: dict[tuple[str, int], list[bool]] = {}
    for batch in batches:
        for block, rows in _blocks(batch):
            column = rows.column("line")
            if block not in ends:
                first_lines[block], ends[block] = column.take(pa.array([0])), [False, True, False]
            outside, inside, breaks = ends[block]
            for line in column.filter(pc.match_substring(column, '"')).to_pylist():
                same = outside == inside
                outside = ends_inside(line, outside)
                inside = outside if same else ends_inside(line, inside)
                breaks |= outside
            ends[block] = [outside, inside, breaks]
    if ends:
        names, starts = zip(*ends)
        yield pa.record_batch([names, starts, pa.concat_arrays(first_lines.values()), *map(pa.array, zip(*ends.values()))], _BLOCK_COLUMNS)


def text_blocks(lines: DataFrame) -> DataFrame:
    """``file_name, block_start, first_line, from_outside, from_inside, breaks`` of every block, by one job over all lines when it is called.

    The driver keeps these rows, one per block, as it keeps Spark's own list of the blocks. So files are not read again for them.
    """
    found = lines.select("file_name", "block_start", "line").mapInArrow(_block_summaries, _BLOCKS)
    return lines.sparkSession.createDataFrame(found.toArrow())


def blocks_around_borders(blocks: DataFrame) -> dict[tuple[str, int], bool]:
    """The blocks, by file and start, that begin or end inside a quoted field, with whether they begin there."""
    ends = {(b.file_name, b.block_start): (b.from_outside, b.from_inside) for b in blocks.collect()}
    found, file, inside = {}, None, False
    for block in sorted(ends):
        starts_inside = inside and block[0] == file
        file, inside = block[0], ends[block][starts_inside]
        if starts_inside or inside:
            found[block] = starts_inside
    return found


def _record_parts(batches: Iterator[pa.RecordBatch], starting_inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Records of each block, and the parts of those that cross its borders: ``end``, ``middle`` or ``start``."""
    block, inside, open_lines, crosses = None, False, [], False

    def rows(lines: list[str], part: str | None) -> pa.RecordBatch:
        n = len(lines)
        return pa.record_batch([pa.array([block[0]] * n, pa.string()), pa.array([block[1]] * n, pa.int64()), pa.array(lines, pa.string()), pa.array([part] * n, pa.string())],
                               ["file_name", "block_start", "line", "part"])

    for batch in batches:
        for found, lines in _blocks(batch):
            if found != block:
                if open_lines:
                    yield rows(["\n".join(open_lines)], "middle" if crosses else "start")
                block, inside, open_lines = found, found in starting_inside, []
                crosses = inside
            column = lines.column("line")
            quoted = np.flatnonzero(pc.match_substring(column, '"').to_numpy(zero_copy_only=False))
            if not inside and not len(quoted):
                yield pa.record_batch([lines.column("file_name"), lines.column("block_start"), column, pa.nulls(len(lines), pa.string())], ["file_name", "block_start", "line", "part"])
                continue
            open_after, at, texts = np.zeros(len(lines), bool), 0, column.to_pylist()
            for i in quoted:
                open_after[at:i] = inside
                inside, at = ends_inside(texts[i], inside), i
            open_after[at:] = inside
            whole = []
            for text, still_open in zip(texts, open_after):
                if not open_lines and not still_open and not crosses:
                    whole.append(text)
                    continue
                open_lines.append(text)
                if not still_open:
                    if crosses:
                        yield rows(["\n".join(open_lines)], "end")
                    else:
                        whole.append("\n".join(open_lines))
                    open_lines, crosses = [], False
            yield rows(whole, None)
    if open_lines:
        yield rows(["\n".join(open_lines)], "middle" if crosses else "start")


def csv_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """``file_name, line`` of every record, from ``line, file_name, block_start`` rows as Spark reads them and their ``text_blocks``.

    A field still open at the end of its file ends there.
    """
    if blocks.where("breaks").isEmpty():
        return lines.select("file_name", "line")
    around = blocks_around_borders(blocks)
    inside = {block for block, starts_inside in around.items() if starts_inside}

    def parts(of: DataFrame) -> DataFrame:
        return of.select("file_name", "block_start", "line").mapInArrow(lambda batches: _record_parts(batches, inside), _PARTS)

    if not inside:
        return parts(lines).select("file_name", "line")
    whole = parts(lines).where("part is null").select("file_name", "line")
    # Only blocks around such borders are put together again. A broadcast join keeps their lines in order.
    near = F.broadcast(lines.sparkSession.createDataFrame(list(around), "file_name string, block_start long"))
    # Along a file, parts come as start, middle..., end; a block's end part precedes its start part.
    crossing = parts(lines.join(near, ["file_name", "block_start"], "leftsemi")).where("part is not null")
    crossing = crossing.withColumn("place", F.struct("block_start", F.col("part") == "start"))
    last = F.array_sort(F.collect_list(F.struct("place", "part", "line")))
    joined = crossing.groupBy("file_name").agg(last.alias("parts"))

    def join(records, part):
        last = F.size(records) - 1
        continued = F.concat(F.slice(records, 1, F.greatest(last, F.lit(0))), F.array(F.concat_ws("\n", F.get(records, last), part["line"])))
        return F.when(part["part"] == "start", F.concat(records, F.array(part["line"]))).otherwise(continued)

    return whole.union(joined.select("file_name", F.explode(F.aggregate("parts", F.array().cast("array<string>"), join))))
