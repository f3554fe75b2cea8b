"""Preparation of language-model training text: fingerprints, de-duplication,
personal data, quality, toxicity, decontamination, tokenizing and chat format."""

import sys

from pyspark import cloudpickle

# Functions sent to Python workers carry their code along, so the executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
