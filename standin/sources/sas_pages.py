"""Use pandas to decode the pages of a SAS file that start within a byte range."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader


class PageRange(SAS7BDATReader):
    """Reads the pages from byte ``start`` up to byte ``end``. Records never span pages, so ranges are independent.

    Each reader first parses the file metadata, which ends with the first page that contains
    records. That page belongs to the range that starts at 0.
    """

    def __init__(self, stream: pa.NativeFile, start: int, end: int) -> None:
        self._stream = stream
        self._end = end
        self._has_ended = False
        super().__init__(stream, convert_dates=False)
        if start:
            pages_to_skip = max(0, -((stream.tell() - start) // self._page_length))
            stream.seek(
                min(stream.tell() + pages_to_skip * self._page_length, stream.size())
            )
            self._read_next_page()

    def chunks(self, chunk_bytes: int) -> Iterator[pd.DataFrame]:
        """Yield the range's records in chunks of about ``chunk_bytes``."""
        while not self._has_ended and self.row_count:
            if (chunk := self.read(max(1, chunk_bytes // self.row_length))).empty:
                return
            yield chunk

    def _read_next_page(self) -> bool:
        self._has_ended = self._stream.tell() >= self._end or super()._read_next_page()
        return self._has_ended

    def _chunk_to_dataframe(self) -> pd.DataFrame:
        # Trim the buffers: pandas expects full chunks, but a range's record count is not known in advance.
        rows_read = self._current_row_in_chunk_index
        self._byte_chunk, self._string_chunk = (
            self._byte_chunk[:, : 8 * rows_read],
            self._string_chunk[:, :rows_read],
        )
        return super()._chunk_to_dataframe()
