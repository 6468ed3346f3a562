"""Files as landed against Python's own readers. All contents are made up for the tests."""

from __future__ import annotations

import csv
import hashlib
import io
import os
import random
import zipfile

import pytest
from apura.sources import landed

FILES = "caminho string, conteudo binary"
ASSET_HEADER = ["ANO_ELEICAO", "SQ_CANDIDATO", "VR_BEM_CANDIDATO"]
VOTE_HEADER = ["NR_TURNO", "QT_VOTOS_NOMINAIS", "ANO_ELEICAO", "SQ_CANDIDATO"]


def delimited(rows: list[list[str]], end: str = "\n") -> bytes:
    out = io.StringIO(newline="")
    csv.writer(out, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator=end).writerows(rows)
    return out.getvalue().encode("latin-1")


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("leiame.pdf", b"%PDF")
        zf.writestr("dados/", b"")
        for name, data in members.items():
            zf.writestr(f"dados/{name}", data)
    return out.getvalue()


@pytest.mark.parametrize("block", [1, 7, 64, landed.BLOCK])
def test_records_do_not_depend_on_blocks(spark, block):
    rng = random.Random(block)
    texts = ["", "a", " padded ", 'say ""x""', 'one "quoted" word', "two; parts", "line\nbreak", "cr\r\nlf\n\n", '"', "#NULO#", "ção", "\n"]
    rows = [["A", "B", "A", "C"]] + [rng.choices(texts, k=rng.choice([3, 4, 4, 5])) for _ in range(25 if block < 9 else 300)]
    blank = delimited(rows, "\r\n").replace(b'"\r\n"', b'"\r\n\r\n"', 3)
    found = {
        "x/one.csv": {"one.csv": delimited(rows)},
        "x/two.CSV": {"two.CSV": blank.removesuffix(b"\r\n")},
        "x/z.zip": {"dados/m.Csv": b"A;B\n1;2;3\n4", "dados/empty.csv": b""},
    }
    files = [(path, archive(**{m.removeprefix("dados/"): d for m, d in members.items()}) if path.endswith("zip") else next(iter(members.values()))) for path, members in found.items()]
    files += [("x/cut.zip", files[2][1][:60]), ("x/nothing.zip", b""), ("x/other.pdf", b'"A";"B"\n1;2'), ("x/void.csv", b"")]
    expected = {}
    for path, members in found.items():
        for member, data in members.items():
            header, *records = [r for r in csv.reader(io.StringIO(data.decode("latin-1"), newline=""), delimiter=";") if r] or [[]]
            for line, fields in enumerate(records, 2):
                values = {n: fields[i] if i < len(fields) and fields[i] not in landed.NO_VALUE else None for i, n in reversed(list(enumerate(header)))}
                expected[path, member, line] = values
    table = spark.createDataFrame(files, FILES)
    read = landed.with_names(landed.read_records(table, block=block)).collect()
    assert len(read) == len(expected) and {(r.caminho, r.membro, r.linha): r.valores for r in read} == expected
    if block == landed.BLOCK:
        assert {r.membro for r in landed.read_official_files(table, "TWO").collect()} == {"two.CSV"}
        assert landed.read_official_files(table.limit(0)).count() == 0
        assert {r.caminho for r in landed.broken_archives(table).collect()} == {"x/cut.zip", "x/nothing.zip"}


def test_manifest_shows_repeated_and_broken_files(spark):
    good = archive(**{"a.csv": b"A\n1"})
    files = [("b.zip", good), ("a.ZIP", good), ("cut.zip", good[:50]), ("empty.csv", b"")]
    rows = {r.caminho: tuple(r)[1:] for r in landed.file_manifest(spark.createDataFrame(files, FILES)).collect()}
    size, digest = len(good), hashlib.sha256(good).hexdigest()
    assert rows == {
        "b.zip": (digest, size, "a.ZIP", 2),
        "a.ZIP": (digest, size, "a.ZIP", 2),
        "cut.zip": (hashlib.sha256(good[:50]).hexdigest(), 50, "cut.zip", None),
        "empty.csv": (hashlib.sha256(b"").hexdigest(), 0, "empty.csv", None),
    }
