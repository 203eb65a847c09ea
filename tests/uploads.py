"""Pure-Python reference parser for population uploads, used to verify job output."""

import gzip
import zlib
from contextlib import suppress

from epilake.sources.tables import Tables


def load_readable_uploads(tables: Tables) -> list[tuple]:
    """Return each readable upload with its decompressed bytes, oldest first."""
    readable_uploads = []
    for upload in tables.uploads.orderBy("landed_at", "upload_id").collect():
        if upload.content:
            with suppress(OSError, EOFError, zlib.error):
                readable_uploads.append((upload, gzip.decompress(upload.content)))
    return readable_uploads


def extract_2019_cells(tsv_bytes: bytes) -> list[tuple[str, str | None]]:
    """Return the first field and the 2019 column value for each non-empty TSV data row."""
    header, *lines = [line.split("\t") for line in tsv_bytes.decode().split("\n")]
    rows = [dict(zip([name.strip() for name in header], fields)) for fields in lines]
    return [
        (fields[0], row.get("2019"))
        for fields, row in zip(lines, rows)
        if fields != [""]
    ]
