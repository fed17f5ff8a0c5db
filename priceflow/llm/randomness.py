"""Column expressions that test whether a token is consistent with uniform randomness in its encoding."""

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.columns import evaluate_once, first_matching_key, named_struct

# Alphabets ordered from smallest to largest, each split into (digits, uppercase letters, other characters).
ENCODINGS = {
    "hex": (string.digits, "", "abcdef"),
    "upper_hex": (string.digits, "ABCDEF", ""),
    "base32": ("234567", string.ascii_uppercase, ""),
    "base36": (string.digits, "", string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase, ""),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.digits, string.ascii_uppercase, string.ascii_lowercase + "+/"),
    "base64url": (string.digits, string.ascii_uppercase, string.ascii_lowercase + "-_"),
}
_TEST_NAMES = ("symbols", "classes", "runs", "serial")


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does."""
    return first_matching_key(
        {
            name: token.rlike(f"^[{re.escape(''.join(parts))}]+$")
            for name, parts in ENCODINGS.items()
        }
    )


def randomness_p_values(token: Column, encoding: Column) -> Column:
    """Return p-values for four tests of uniform, independent characters. Small values indicate non-randomness.

    - `symbols` and `classes`: chi-squared tests on character and character class frequencies.
    - `runs`: runs test on the number of transitions between character classes.
    - `serial`: serial correlation test on adjacent characters.

    All tests use normal approximations, which are adequate for tokens of about 20 characters or more.
    """
    length = F.length(token).cast("double")
    alphabet = _lookup_by_encoding(encoding, "".join)
    alphabet_size = F.length(alphabet).cast("double")
    class_probs = _lookup_by_encoding(
        encoding, lambda parts: [len(part) / len("".join(parts)) for part in parts]
    )
    digits_end, upper_end = (
        _lookup_by_encoding(
            encoding, lambda parts, stop=stop: len("".join(parts[:stop]))
        )
        for stop in (1, 2)
    )

    def symbol_test(codes: Column) -> Column:
        sum_squares = _array_sum(
            F.array_distinct(codes), lambda code: _count_occurrences(codes, code) ** 2
        )
        return _chi_squared_sf(
            sum_squares * alphabet_size / length - length, alphabet_size - 1
        )

    def class_test(classes: Column) -> Column:
        terms = F.transform(
            class_probs,
            lambda prob, i: F.when(
                prob > 0, _count_occurrences(classes, i) ** 2 / prob
            ),
        )
        non_null_terms = F.array_compact(terms)
        return _chi_squared_sf(
            _array_sum(non_null_terms) / length - length, F.size(non_null_terms) - 1
        )

    def runs_test(classes: Column) -> Column:
        p_pair, p_triple = (
            _array_sum(class_probs, lambda prob, power=power: prob**power)
            for power in (2, 3)
        )
        same_class_pairs = _sum_adjacent_pairs(
            classes, lambda left, right: (left == right).cast("double")
        )
        variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
            p_triple - p_pair**2
        )
        return 2 * _normal_sf(
            F.abs(same_class_pairs - (length - 1) * p_pair) / F.sqrt(variance)
        )

    def serial_test(codes: Column) -> Column:
        mean = (alphabet_size - 1) / 2
        variance = (alphabet_size**2 - 1) / 12
        sum_products = _sum_adjacent_pairs(
            codes, lambda left, right: (left - mean) * (right - mean)
        )
        return 2 * _normal_sf(F.abs(sum_products) / variance / F.sqrt(length - 1))

    def run_all_tests(codes: Column) -> Column:
        classes = F.transform(
            codes,
            lambda code: (code >= digits_end).cast("int")
            + (code >= upper_end).cast("int"),
        )
        return named_struct(
            symbols=symbol_test(codes),
            classes=evaluate_once(classes, class_test),
            runs=evaluate_once(classes, runs_test),
            serial=serial_test(codes),
        )

    characters = F.regexp_extract_all(token, F.lit("."), 0)
    return evaluate_once(
        F.transform(characters, lambda character: F.instr(alphabet, character) - 1),
        run_all_tests,
    )


def combined_p_value(p_values: Column) -> Column:
    """Combine the tests' p-values using Simes' method, which allows for positively correlated tests."""
    sorted_p_values = evaluate_once(
        p_values,
        lambda results: F.sort_array(F.array(*[results[name] for name in _TEST_NAMES])),
    )
    return F.least(
        F.array_min(
            F.transform(
                sorted_p_values, lambda p, rank: p * len(_TEST_NAMES) / (rank + 1)
            )
        ),
        F.lit(1.0),
    )


def _lookup_by_encoding(
    encoding: Column, value_fn: Callable[[tuple[str, ...]], object]
) -> Column:
    map_items = [
        F.lit(item)
        for name, parts in ENCODINGS.items()
        for item in (name, value_fn(parts))
    ]
    return F.create_map(*map_items)[encoding]


def _array_sum(
    values: Column, term_fn: Callable[[Column], Column] = lambda value: value
) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term_fn(value))


def _count_occurrences(values: Column, target: Column) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("double")


def _sum_adjacent_pairs(
    values: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    return _array_sum(
        F.array_compact(
            F.transform(values, lambda value, i: term_fn(value, F.get(values, i + 1)))
        )
    )


def _chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_sf((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_sf(z_score: Column) -> Column:
    """Approximate the standard normal survival function to 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return evaluate_once(z_score, upper_tail)
