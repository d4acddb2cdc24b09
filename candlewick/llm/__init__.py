"""Training corpus preparation: filtering, scanning, deduplication and mixing.

Operators take a table of documents with an integer ``doc_id`` and a ``text``, or of web pages with
a ``page_id``, a ``url`` and ``html``. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
