"""Helper for measuring peak Python and NumPy memory allocation."""

import tracemalloc


def measure_peak_megabytes(func):
    """Call ``func`` and return its result and peak traced memory in megabytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
