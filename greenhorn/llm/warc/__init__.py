"""Write pages to WARC archives and read archives into DataFrames."""

from greenhorn.llm.warc.archives import read_archives, write_archives
from greenhorn.llm.warc.records import DamagedArchive

__all__ = ["DamagedArchive", "read_archives", "write_archives"]
