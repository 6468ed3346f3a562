"""The publisher's files as landed: delimited text, plain or in ZIP archives.

Files come as rows of ``caminho`` and ``conteudo`` (the whole file). They are cut
into blocks of bounded size, and all further work runs on blocks, so the records of
one very large file are read by many tasks.

A block may begin inside a quoted field that holds line breaks. Whether it does follows
from the number of quotes in the blocks before it. So each block counts its
quotes and, for both cases, its record ends; sums of these over the blocks say where
records truly end. Only records that cross the edge of a block are put together from
pieces.

Text is Latin-1, fields are separated by ``;`` and may be quoted with ``"``. Records are
numbered from the header (1); blank lines don't count. Archives that are cut off or
empty give no records; ``broken_archives`` names them.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.session import materialize

BLOCK = 4 << 20
#: Whole fields that stand for "no value" in delimited files.
NO_VALUE = ("#NULO#", "#NULO", "#NE#", "#NE", "")
MEMBER = ["caminho", "membro"]
QUOTE, LINE_END = ord('"'), ord("\n")


def _members(path: str, content: bytes, contains: str) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """The delimited files in a landed file, by full name."""
    wanted = contains.lower()
    if path.lower().endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            if info.filename.lower().endswith(".csv") and wanted in info.filename.lower():
                with archive.open(info) as member:
                    yield info.filename, member
    elif path.lower().endswith(".csv") and wanted in path.rpartition("/")[2].lower():
        yield path.rpartition("/")[2], io.BytesIO(content)


def record_ends(data: bytes, quoted: bool) -> np.ndarray:
    """Places of the line breaks that end a record, for data that begins inside a quoted field or not."""
    text = np.frombuffer(data, np.uint8)
    inside = np.logical_xor.accumulate(text == QUOTE) ^ quoted
    return np.flatnonzero((text == LINE_END) & ~inside)


def _blocks(files: DataFrame, contains: str, size: int) -> DataFrame:
    """Blocks in order: ``caminho``, ``membro``, ``bloco``, ``dados``, ``aspas`` (quotes), ``fora`` and ``dentro``
    (record ends if it begins outside or inside a quoted field). Archives that can't be read give a row with ``erro``."""
    schema = "caminho string, membro string, bloco int, dados binary, aspas long, fora long, dentro long, erro string"
    names = [c.split()[0] for c in schema.split(", ")]

    def row(*values) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                path = path.as_py()
                try:
                    for name, member in _members(path, content.as_py(), contains):
                        k = 0
                        while data := member.read(size):
                            yield row(path, name, k, data, data.count(b'"'), len(record_ends(data, False)), len(record_ends(data, True)), None)
                            k += 1
                except Exception as error:  # whatever a damaged archive raises is its reason
                    yield row(path, None, None, None, None, None, None, f"{type(error).__name__}: {error}")

    return files.select("caminho", "conteudo").mapInArrow(cut, schema)


def _fields(lines) -> list[list[str]]:
    csv.field_size_limit(1 << 30)
    return [fields for fields in csv.reader(lines, delimiter=";") if fields]


def _cut_records(blocks: DataFrame) -> DataFrame:
    """Each block's whole records, numbered from 1 in ``n``, and the pieces at its edges.

    A piece has ``registro``, the number of record ends before it, and ``fim``, the block in which its record ends.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ends = record_ends(b.dados, b.citado)
                place = {"caminho": b.caminho, "membro": b.membro, "bloco": b.bloco}
                first, last = (ends[0] + 1, ends[-1] + 1) if len(ends) else (len(b.dados), len(b.dados))
                whole = _fields(io.StringIO(b.dados[first:last].decode("latin-1"), newline=""))
                pieces = [(b.dados[:first], b.antes, b.bloco + (not len(ends)))]
                if len(ends):
                    pieces.append((b.dados[last:], b.antes + len(ends), b.bloco + 1))
                if whole:
                    yield pd.DataFrame({**place, "n": range(1, len(whole) + 1), "campos": whole, "registro": None, "fim": None, "pedaco": None})
                yield pd.DataFrame({**place, "n": None, "campos": None, "registro": [p[1] for p in pieces], "fim": [p[2] for p in pieces], "pedaco": [p[0].decode("latin-1") for p in pieces]})

    return blocks.mapInPandas(cut, "caminho string, membro string, bloco int, n int, campos array<string>, registro long, fim int, pedaco string")


def _fields_of_record(text: str) -> Column:
    """A single record's fields; null for a blank line."""

    @F.pandas_udf("array<string>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([next(iter(_fields(io.StringIO(t, newline=""))), None) for t in texts], dtype=object)

    return run(text)


def read_records(files: DataFrame, contains: str = "", block: int = BLOCK) -> DataFrame:
    """All records, headers included: ``caminho``, ``membro``, ``linha`` and ``campos``.

    Only members (or plain files) whose name has ``contains`` in it are read, case ignored.
    """
    blocks = _blocks(files, contains, block)
    counts = materialize(blocks.drop("dados"))
    broken = counts.where("erro is not null").select("caminho").distinct()
    # One short row for each block.
    before = Window.partitionBy(*MEMBER).orderBy("bloco").rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.coalesce(F.sum("aspas").over(before), F.lit(0)) % 2 == 1
    starts = counts.where("erro is null").withColumn("citado", quoted).withColumn("antes", F.coalesce(F.sum(F.when(F.col("citado"), F.col("dentro")).otherwise(F.col("fora"))).over(before), F.lit(0)))
    starts = starts.join(broken, "caminho", "left_anti").select(*MEMBER, "bloco", "citado", "antes")
    cut = materialize(_cut_records(blocks.select(*MEMBER, "bloco", "dados").join(starts, [*MEMBER, "bloco"])))

    whole = cut.where("n is not null").select(*MEMBER, "bloco", "n", "campos")
    pieces = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("bloco", "registro", "pedaco"))), lambda p: p["pedaco"]), "")
    crossing = cut.where("registro is not null").groupBy(*MEMBER, "registro").agg(F.max("fim").alias("bloco"), pieces.alias("texto"))
    # The record that ends in a block comes before those that lie in it.
    crossing = materialize(crossing.select(*MEMBER, "bloco", F.lit(0).alias("n"), _fields_of_record("texto").alias("campos")).where("campos is not null"))
    sizes = whole.select(*MEMBER, "bloco", F.lit(0).alias("a"), F.lit(1).alias("b")).unionByName(crossing.select(*MEMBER, "bloco", F.lit(1).alias("a"), F.lit(0).alias("b")))
    sizes = sizes.groupBy(*MEMBER, "bloco").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    offsets = sizes.select(*MEMBER, "bloco", "a", F.coalesce(F.sum(F.col("a") + F.col("b")).over(before), F.lit(0)).alias("antes"))
    line = F.col("antes") + F.when(F.col("n") == 0, 1).otherwise(F.col("a") + F.col("n"))
    return whole.unionByName(crossing).join(offsets, [*MEMBER, "bloco"]).select(*MEMBER, line.cast("long").alias("linha"), "campos")


def with_names(records: DataFrame) -> DataFrame:
    """Records but the headers, with ``valores``: each header name's text, null where there is no value.

    Surplus fields are dropped and missing ones are null. Of equal names in a header the first counts.
    """
    header = records.where("linha = 1").select(*MEMBER, F.array_distinct("campos").alias("nomes"), F.col("campos").alias("_all"))
    header = header.select(*MEMBER, "nomes", F.transform("nomes", lambda n: (F.array_position("_all", n) - 1).cast("int")).alias("lugares"))

    def value(at: Column) -> Column:
        text = F.get("campos", at)
        return F.when(~text.isin(*NO_VALUE), text)

    rows = records.where("linha > 1").join(header, MEMBER)
    return rows.select(*MEMBER, "linha", F.map_from_arrays("nomes", F.transform("lugares", value)).alias("valores"))


def read_official_files(files: DataFrame, contains: str = "") -> DataFrame:
    """One row per record: ``caminho``, ``membro``, ``linha`` and ``valores``."""
    return with_names(read_records(files, contains))


def _n_members(path: str, content: bytes) -> tuple[int | None, str | None]:
    if not path.lower().endswith(".zip"):
        return None, None
    try:
        return sum(not i.is_dir() for i in zipfile.ZipFile(io.BytesIO(content)).infolist()), None
    except Exception as error:  # whatever a damaged archive raises is its reason
        return None, f"{type(error).__name__}: {error}"


def _register(files: DataFrame) -> DataFrame:
    @F.pandas_udf("n long, motivo string")
    def archive(paths: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_n_members(p, c) for p, c in zip(paths, contents, strict=True)], columns=["n", "motivo"]).astype({"n": "Int64"})

    return files.select(
        "caminho", F.sha2("conteudo", 256).alias("hash_arquivo"), F.octet_length("conteudo").cast("long").alias("tamanho_bytes"), archive("caminho", "conteudo").alias("arquivo")
    )


def broken_archives(files: DataFrame) -> DataFrame:
    """Archives that can't be read, with the reason: ``caminho`` and ``motivo``."""
    return _register(files).where("arquivo.motivo is not null").select("caminho", "arquivo.motivo")


def file_manifest(files: DataFrame) -> DataFrame:
    """One row per file: hash, size, the first path with the same content, and the members of an archive."""
    each = materialize(_register(files))
    first = each.groupBy("hash_arquivo").agg(F.min("caminho").alias("primeiro_caminho"))
    return each.join(first, "hash_arquivo").select("caminho", "hash_arquivo", "tamanho_bytes", "primeiro_caminho", F.col("arquivo.n").alias("n_membros"))
