"""Statistical tests for whether a string is uniformly random over an encoding's alphabet."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

# Character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.digits + "+/", string.ascii_uppercase, string.ascii_lowercase),
}
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")


def infer_encoding(symbols: set[str]) -> str:
    """Return the smallest encoding that covers the symbols and has every character class represented.

    A plain word therefore falls back to base64, where it is very unlikely, instead of a 26-letter alphabet.
    """
    for name, char_classes in ENCODINGS.items():
        if not any(map(symbols.isdisjoint, char_classes)) and symbols.issubset(
            "".join(char_classes)
        ):
            return name
    return "base64"


def assess(token: str) -> tuple[str, float]:
    """Return a token's encoding and a p-value, which is uniform for random tokens and near zero otherwise.

    The token must consist of at least three standard or URL-safe base64 symbols, without padding.
    """
    token = token.translate(_URL_SAFE_TO_STANDARD)
    encoding = infer_encoding(set(token))
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    class_by_value = [
        class_id for class_id, chars in enumerate(char_classes) for _ in chars
    ]
    values = list(map(alphabet.index, token))
    class_ids = [class_by_value[value] for value in values]
    class_probs = [len(chars) / len(alphabet) for chars in char_classes]
    p_values = (
        uniformity_p_value(values, [1 / len(alphabet)] * len(alphabet)),
        uniformity_p_value(class_ids, class_probs),
        runs_p_value(class_ids, class_probs),
        serial_correlation_p_value(values, len(alphabet)),
    )
    return encoding, _fisher_combined_p_value(p_values)


def uniformity_p_value(values: Sequence[int], expected_probs: Sequence[float]) -> float:
    """Return the p-value of Pearson's chi-squared test on the value frequencies."""
    sum_squares = sum(
        count * count / expected_probs[value]
        for value, count in Counter(values).items()
    )
    return chi_squared_tail(
        sum_squares / len(values) - len(values), len(expected_probs) - 1
    )


def runs_p_value(class_ids: Sequence[int], class_probs: Sequence[float]) -> float:
    """Return the two-sided p-value of a runs test on character classes, such as lower-case letters."""
    n_pairs = len(class_ids) - 1
    p_pair, p_triple = (sum(prob**power for prob in class_probs) for power in (2, 3))
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair * p_pair
    )
    n_equal_pairs = sum(left == right for left, right in pairwise(class_ids))
    return math.erfc(abs(n_equal_pairs - n_pairs * p_pair) / math.sqrt(2 * variance))


def serial_correlation_p_value(values: Sequence[int], alphabet_size: int) -> float:
    """Return the two-sided p-value of a lag-1 serial correlation test."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    sum_products = sum(
        (left - mean) * (right - mean) for left, right in pairwise(values)
    )
    return math.erfc(abs(sum_products) / variance / math.sqrt(2 * (len(values) - 1)))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability via the incomplete gamma function's finite series."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_stat)))


def _fisher_combined_p_value(p_values: Sequence[float]) -> float:
    if min(p_values) == 0:
        return 0.0
    return chi_squared_tail(-2 * sum(map(math.log, p_values)), 2 * len(p_values))
