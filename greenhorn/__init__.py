"""Predict the future experts of a Q&A site from their first months of activity."""

import sys

from pyspark import cloudpickle

from greenhorn.settings import PageRankSettings, Settings, SkillSettings

__all__ = ["PageRankSettings", "Settings", "SkillSettings"]

# Pickle by value so that the few functions that run on executors are serialized with their tasks and
# only the submitting host needs this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
