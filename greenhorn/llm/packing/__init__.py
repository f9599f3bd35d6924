"""Pack documents into training sequences, filling each with the lexical nearest neighbors of its first document."""

from greenhorn.llm.packing.shards import assemble_sequences, pack_documents
from greenhorn.llm.packing.windows import Packing

__all__ = ["Packing", "assemble_sequences", "pack_documents"]
