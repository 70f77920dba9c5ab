"""Finds credentials in texts: by their form, and by how little their surroundings foretell them.

Three patterns find secrets of known form. Other strings that stand after a sensitive
word are measured: zstandard, primed with common identifiers and the text around,
compresses an ordinary name to little, but can't shorten a random key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import read_table

KINDS = ["assign", "access", "hex", "novel"]
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A whole name, perhaps of two words, and the string that follows on the same line.
NAMED = re.compile(
    r"""(?<![\w.-])((?:(?:private|access|license|secret|api)\x20)?[\w.-]++)(?=["'\]]{0,3}[ \t:=>]++["']?([A-Za-z0-9+/_=-]{16,}))""",
    re.ASCII | re.IGNORECASE,
)
# Words that announce a credential wherever they stand in a name.
SENSITIVE = re.compile(
    r"auth|bearer|credential|signature|pwd|passw|passphrase|secret|token|webhook|(?:private|access|license|api)[ _.-]?key",
    re.IGNORECASE,
)
# Names that programs and settings are full of.
IDENTIFIERS = (
    "access account address application argument authentication authorization bearer client config configuration "
    "connection content context controller credentials database default description environment example exception "
    "factory function handler header identifier implementation instance interface localhost manager message method "
    "namespace number object option parameter password placeholder private production property provider public "
    "reference repository request resource response return schema secret security server service session settings "
    "signature string template testing timeout token transaction undefined username validation value variable version "
    "your_api_key_here changeme 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds, for each of its characters."""
    import zstandard

    primed = zstandard.ZstdCompressionDict(
        f"{IDENTIFIERS} {around}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_checksum=False, write_content_size=False)
    lead = around[-8:]
    added = len(compressor.compress((lead + candidate).encode())) - len(compressor.compress(lead.encode()))
    return added / len(candidate)


def secret_spans(text: str | None, least_novelty: float = 0.7, context: int = 2000) -> list[tuple[int, int, int]]:
    """(start, number of its kind, end) of each finding in ``text``, in order."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(spans)
    for match in NAMED.finditer(text):
        if not SENSITIVE.search(match[1]):
            continue
        start, end = match.span(2)
        value = match[2]
        if any(s < end and start < e for s, _, e in known):
            continue
        if not (re.search(r"\d", value) and re.search(r"[A-Za-z]", value)):
            continue
        around = text[max(0, start - context) : start] + text[end : end + context]
        if novelty(value, around) >= least_novelty:
            spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row for each document: counts by kind, and all places as ``kind:start:end``.

    Places count code points of the whole text, the end exclusive. A null or empty
    text has none: zero counts and an empty list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                spans = secret_spans(text.as_py())
                named = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
                base = ",".join(name for name, (_, kind, _) in zip(named, spans) if kind < 3)
                counts = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
                digest = hashlib.sha256(base.encode()).hexdigest()
                rows.append((doc_id, *counts[:3], digest, ",".join(named), counts[3]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)


def document_secrets(spark, folder: str) -> DataFrame:
    """The credentials found in every document of ``folder``."""
    return find_secrets(read_table(spark, folder, "documents"))
