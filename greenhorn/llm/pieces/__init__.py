"""SentencePiece encoding and decoding for DataFrames."""

from greenhorn.llm.pieces.jobs import decode_documents, encode_documents
from greenhorn.llm.pieces.model import PieceModel

__all__ = ["PieceModel", "decode_documents", "encode_documents"]
