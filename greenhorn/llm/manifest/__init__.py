"""A Merkle tree over the rows of a dataset, with inclusion proofs for individual rows."""

from greenhorn.llm.manifest.jobs import Manifest, folded_root, leaf_digest, siblings_of
from greenhorn.llm.manifest.witnesses import TreeShape

__all__ = ["Manifest", "TreeShape", "folded_root", "leaf_digest", "siblings_of"]
