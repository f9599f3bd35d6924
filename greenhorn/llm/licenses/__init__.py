"""Detect the licenses of texts and score how restrictive they are."""

from greenhorn.llm.licenses.catalogue import NOTICES, Policy
from greenhorn.llm.licenses.jobs import labels_of, scan_licenses

__all__ = ["NOTICES", "Policy", "labels_of", "scan_licenses"]
