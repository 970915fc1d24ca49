"""Column helpers used across the operators."""

from tickframe.functions.columns import (
    epoch_micros,
    from_epoch_micros,
    nan_to_null,
    exact_mean_greater,
    exact_running_sums,
    exact_window_sums,
)

__all__ = ["epoch_micros", "from_epoch_micros", "nan_to_null", "exact_mean_greater", "exact_running_sums", "exact_window_sums"]
