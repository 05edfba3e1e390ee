"""A battery of tests for whether a token's characters were drawn at random, as SQL expressions."""

from math import pi, sqrt
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    btrim,
    cbrt,
    coalesce,
    exp,
    get,
    lit,
    log,
    octet_length,
    position,
    replace,
    signum,
    size,
    split,
    struct,
    transform,
    when,
)

from tillmark.functions.columns import bind_once

# The alphabets of common encodings, smallest first, each in the order of its digit values.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def infer_encoding(token: Column) -> Column:
    """Return the number in ``ALPHABETS`` of the first that can spell ``token``, or null."""
    numbered = enumerate(map(lit, ALPHABETS.values()))
    return coalesce(
        *(when(btrim(token, each) == "", number) for number, each in numbered)
    )


def get_alphabet(encoding: Column) -> Column:
    return lit(list(ALPHABETS.values()))[encoding]


def p_values(token: Column, encoding: Column) -> Column:
    """Test a token of two or more characters against uniform, independent draws of digits.

    The result is a struct of three p-values, small for a token with a pattern, or null if the
    encoding cannot spell it: ``uniformity`` (chi-squared test of the character counts), ``runs``
    (how often it changes between the alphabet's halves) and ``serial`` (correlation of neighbours).
    """

    def battery(alphabet: Column) -> Column:
        middle = (octet_length(alphabet) + 1) / 2
        spread = F.sqrt((octet_length(alphabet) ** 2 - 1) / 12)
        standardized = transform(
            split(token, ""),
            lambda digit: (position(digit, alphabet) - middle) / spread,
        )
        tests = bind_once(
            standardized,
            lambda values: struct(
                _normal_tail_probability(_uniformity_score(token, alphabet)).alias(
                    "uniformity"
                ),
                _serial_correlation_p_value(
                    transform(values, lambda value: signum(value))
                ).alias("runs"),
                _serial_correlation_p_value(values).alias("serial"),
            ),
        )
        return when(btrim(token, alphabet) == "", tests)

    return bind_once(get_alphabet(encoding), battery)


def non_randomness_score(token: Column, encoding: Column) -> Column:
    """Combine the tests by Fisher's method: about 6 for a random token, more the less it is one."""

    def combined(p: Column) -> Column:
        return -2 * log(p["uniformity"] * p["runs"] * p["serial"] + 1e-300)

    return bind_once(p_values(token, encoding), combined)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared statistic as a normal score, by Wilson and Hilferty's cube root."""
    length = F.length(token)
    freedom = octet_length(alphabet) - 1
    squared_counts = transform(
        array_distinct(split(token, "")),
        lambda digit: (length - F.length(replace(token, digit))) ** 2,
    )
    chi_squared = _total(squared_counts) * octet_length(alphabet) / length - length
    variance = 2 / (9 * freedom)
    return (cbrt(chi_squared / freedom) - 1 + variance) / F.sqrt(variance)


def _serial_correlation_p_value(standardized: Column) -> Column:
    """Return the two-sided p-value of the products of neighbours. Over signs, they count runs."""

    def test(values: Column) -> Column:
        products = transform(values, lambda value, at: value * get(values, at + 1))
        score = _total(array_compact(products)) / F.sqrt(size(values) - 1)
        return 2 * _normal_tail_probability(F.abs(score))

    return bind_once(standardized, test)


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), add)


def _normal_tail_probability(score: Column) -> Column:
    """Return P(Z > score) to 1.2% however far out, by the formula of Börjesson and Sundberg."""

    def tail(z: Column) -> Column:
        density = exp(-z * z / 2) / sqrt(2 * pi)
        beyond = density * pi / ((pi - 1) * F.abs(z) + F.sqrt(z * z + 2 * pi))
        return when(z >= 0, beyond).otherwise(1 - beyond)

    return bind_once(score, tail)
