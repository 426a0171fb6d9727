"""Python worker tuning for iterative jobs that run many short, similar tasks."""

import ctypes
import gc
import platform
from functools import cache

# glibc mallopt parameters M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


@cache
def prepare_worker() -> None:
    """Reduce per-task garbage collection and allocation overhead. Call at the start of a task.

    Spark runs GC after every task; freezing existing objects avoids rescanning imported modules.
    Raising the malloc thresholds keeps freed arrays' memory from being returned to the OS and then
    page-faulted back in, which on virtual machines can take longer than the computation itself.
    """
    gc.freeze()
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_MMAP_THRESHOLD, 32 * 1024 * 1024)
        mallopt(_TRIM_THRESHOLD, 256 * 1024 * 1024)
