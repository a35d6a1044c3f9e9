"""Parameter checks shared by the jobs: every job validates before it reads."""

from __future__ import annotations

import math


def positive_number(name: str, value) -> float:
    """``value`` as a finite number above 0, else ValueError."""
    try:
        number = float(str(value).strip())
    except (TypeError, ValueError):
        raise ValueError(f"{name} must be a positive number, got {value!r}") from None
    if not math.isfinite(number) or number <= 0:
        raise ValueError(f"{name} must be a positive number, got {value!r}")
    return number


def int64(name: str, value) -> int:
    """``value`` as a 64-bit integer (ints or integer text), else ValueError."""
    if isinstance(value, bool):
        raise ValueError(f"{name} must be a 64-bit integer, got {value!r}")
    if isinstance(value, int):
        number = value
    else:
        text = str(value).strip()
        if not text.lstrip("+-").isdigit() or not text.lstrip("+-").isascii():
            raise ValueError(f"{name} must be a 64-bit integer, got {value!r}")
        number = int(text)
    if not -(2 ** 63) <= number < 2 ** 63:
        raise ValueError(f"{name} is outside the 64-bit range: {value!r}")
    return number


def count(name: str, value) -> int:
    """``value`` as a non-negative integer."""
    number = int64(name, value)
    if number < 0:
        raise ValueError(f"{name} must not be negative, got {value!r}")
    return number


def optional_count(name: str, value) -> int | None:
    """``value`` as a non-negative integer, or None where there is no limit."""
    return None if value is None else count(name, value)


def fraction(name: str, value) -> float:
    """``value`` as a number above 0 and below 1."""
    number = positive_number(name, value)
    if number >= 1:
        raise ValueError(f"{name} must be below 1, got {value!r}")
    return number


def ranking(tol, reset_prob, max_rounds) -> dict:
    """Checked settings of a PageRank job."""
    return {"tol": positive_number("tol", tol), "reset_prob": fraction("reset_prob", reset_prob),
            "max_rounds": optional_count("max_rounds", max_rounds)}


def text(name: str, value) -> str:
    if not isinstance(value, str):
        raise ValueError(f"{name} must be text, got {value!r}")
    return value
