"""Keep each per-series fit on one BLAS thread.

Fits run as many concurrent Python tasks, one per core; a multi-threaded BLAS inside
each task oversubscribes the cores and makes small matrix products many times slower.
Sessions built by ``aircast.session`` also set ``OPENBLAS_NUM_THREADS=1`` for executors;
this covers workers started by other sessions, where NumPy is already loaded.
"""

from __future__ import annotations

import ctypes
import glob
import os

_done = False


def single_thread_blas() -> None:
    global _done
    if _done:
        return
    _done = True
    try:
        import numpy

        folder = os.path.join(os.path.dirname(numpy.__file__), os.pardir, "numpy.libs")
        for path in glob.glob(os.path.join(folder, "*openblas*")):
            lib = ctypes.CDLL(path)
            for name in ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads",
                         "openblas_set_num_threads64_", "openblas_set_num_threads"):
                setter = getattr(lib, name, None)
                if setter is not None:
                    setter(ctypes.c_int(1))
                    return
    except OSError:
        return
