"""Statistical randomness tests for strings, implemented with built-in DataFrame functions only.

Secret keys are sampled uniformly from their encoding's alphabet; names, paths and words are not. Each of three tests
yields a z-score that is near zero for a uniformly random string and grows with length for anything else:

- chi-squared: how uniformly the alphabet is used;
- runs: how often the character class (digit, lowercase, uppercase, symbol; or vowel and consonant) changes;
- serial correlation: whether a character's value depends on the previous one.

At 20 to 30 characters, these tests lack the power to distinguish one key from hundreds of paths. Strings that pass are
therefore also scored with a likelihood ratio, based on how paths and names are spelled in the same encoding.
"""

import math
import re
from statistics import fmean
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    exp,
    least,
    length,
    lit,
    octet_length,
    position,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

# Each encoding's alphabet, split into character classes. A string gets the first encoding that covers all its characters.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "letters": ("aeiouy", "bcdfghjklmnpqrstvwxz"),
    "upper_letters": ("AEIOUY", "BCDFGHJKLMNPQRSTVWXZ"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
}
_LETTER_ONLY_ENCODINGS = ("letters", "upper_letters")

# Ordinary text of length n is at least this value times sqrt(n) standard deviations away from a random string.
_TEXT_DEVIATION = 0.75
# Nearly all random strings fall within this many standard deviations.
_RANDOM_DISTANCE = 4

# Vowels, common consonants and rare consonants (lowercase, then uppercase), followed by digits and symbols.
_PHONETIC_CLASSES = (
    "aeiouy",
    "bcdfghlmnprst",
    "jkqvwxz",
    "AEIOUY",
    "BCDFGHLMNPRST",
    "JKQVWXZ",
    digits,
    "+/",
)
# Class transition frequencies per 10,000, measured on 18,513 long paths, URLs and names from Python and Java libraries.
_CLASS_TRANSITION_FREQUENCIES = (
    (917, 7559, 404, 53, 184, 21, 15, 847),
    (4660, 3179, 271, 83, 285, 27, 50, 1445),
    (5609, 2317, 60, 53, 246, 21, 166, 1529),
    (275, 4539, 780, 479, 3297, 210, 15, 405),
    (5512, 1653, 37, 1267, 1069, 72, 30, 361),
    (5479, 1641, 151, 1047, 889, 229, 251, 313),
    (120, 916, 272, 180, 470, 92, 4934, 3017),
    (2349, 5589, 592, 250, 815, 94, 95, 216),
)
# Frequencies of the letters a to z per 1,000, measured on 10,120 long paths, URLs and names from Python libraries.
_LETTER_FREQUENCIES = (
    79,
    13,
    44,
    40,
    122,
    18,
    20,
    16,
    66,
    2,
    9,
    48,
    35,
    66,
    65,
    40,
    3,
    77,
    70,
    88,
    31,
    10,
    9,
    11,
    15,
    2,
)


def run_randomness_tests(strings: Column) -> Column:
    """Test an array of strings, each at least two characters long and in one of the ``ENCODINGS`` or URL-safe Base64.

    Returns one struct per string: ``encoding``, ``length``, the z-scores ``uniformity``, ``runs`` and ``serial``, and
    ``spelling``, the log-likelihood ratio of its phonetic classes and letters under ordinary text versus random sampling.
    """
    normalized = transform(strings, lambda value: translate(value, "-_=", "+/"))
    with_encoding = transform(
        normalized, lambda value: _detect_encoding(value).withField("value", value)
    )
    return transform(transform(with_encoding, _decode_symbols), _compute_test_scores)


def text_p_value(scores: Column) -> Column:
    """Return the probability that ordinary text of the same length would look at least this random.

    The norm of the z-score vector is approximately normal, with a mean that grows with string length. Short strings
    therefore need much smaller scores than long ones to be classified as random.

    A string that passes the tests may get a smaller p-value from its spelling score: by Markov's inequality, text of any
    length has a likelihood ratio of p or less with probability at most p. Long words often pass the tests, so only the
    spelling p-value is used for letter-only strings in a single case.
    """
    distance = sqrt(
        scores["uniformity"] ** 2 + scores["runs"] ** 2 + scores["serial"] ** 2
    )
    z = distance - sqrt(_TEXT_DEVIATION**2 * scores["length"] + 2)
    # Logistic approximation of the normal CDF, from Bowling, Khasawneh, Kaewkuekool and Cho (2009).
    distance_p_value = 1 / (1 + exp(-0.07056 * z**3 - 1.5976 * z))
    spelling_p_value = when(distance <= _RANDOM_DISTANCE, exp(scores["spelling"]))
    return least(
        when(scores["encoding"].isin(*_LETTER_ONLY_ENCODINGS), 1.0).otherwise(
            distance_p_value
        ),
        spelling_p_value,
    )


def benjamini_hochberg_threshold(
    p_values: Column, false_discovery_rate: float
) -> Column:
    """Return the largest significant p-value under the Benjamini-Hochberg step-up procedure, or null if there is none."""
    significant = F.filter(
        sort_array(p_values),
        lambda p, index: p * size(p_values) <= (index + 1) * false_discovery_rate,
    )
    return array_max(significant)


def _detect_encoding(value: Column) -> Column:
    branches = []
    for name, char_classes in ENCODINGS.items():
        alphabet = "".join(char_classes)
        class_probs = [len(char_class) / len(alphabet) for char_class in char_classes]
        fields = {
            "encoding": name,
            "alphabet": alphabet,
            "kind_of": "".join(
                str(class_id) * len(char_class)
                for class_id, char_class in enumerate(char_classes)
            ),
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
            "log_ratios": _transition_log_ratios(alphabet),
            "letter_ratios": [
                _letter_log_ratio(character, alphabet) for character in alphabet
            ],
        }
        encoding_struct = struct(
            *(
                lit(field_value).alias(field_name)
                for field_name, field_value in fields.items()
            )
        )
        branches.append(
            when(value.rlike(f"^[{re.escape(alphabet)}]*+$"), encoding_struct)
        )
    return coalesce(*branches)


def _transition_log_ratios(alphabet: str) -> list[float]:
    """Return the text-versus-random log-likelihood ratio of each phonetic class transition, restricted to ``alphabet``."""
    class_probs = [
        len(set(phonetic_class) & set(alphabet)) / len(alphabet)
        for phonetic_class in _PHONETIC_CLASSES
    ]
    ratios = []
    for counts in _CLASS_TRANSITION_FREQUENCIES:
        total = sum(count for count, prob in zip(counts, class_probs) if prob)
        ratios += [
            math.log(count / total / prob) if prob else 0.0
            for count, prob in zip(counts, class_probs)
        ]
    return ratios


def _letter_log_ratio(character: str, alphabet: str) -> float:
    """Return the log ratio of a letter's frequency in ordinary text to the mean frequency of its phonetic class."""
    if not character.isalpha():
        return 0.0
    frequencies = dict(zip(ascii_lowercase, _LETTER_FREQUENCIES))
    phonetic_class = next(
        members for members in _PHONETIC_CLASSES if character in members
    )
    return math.log(
        frequencies[character.lower()]
        / fmean(
            frequencies[letter.lower()]
            for letter in phonetic_class
            if letter in alphabet
        )
    )


def _decode_symbols(string: Column) -> Column:
    """Add ``symbols`` (each character's one-based alphabet index) and ``sounds`` (its zero-based phonetic class index)."""
    symbols = transform(
        split(string["value"], ""),
        lambda character: position(character, string["alphabet"]),
    )
    class_digits = "".join(
        str(class_id) * len(members)
        for class_id, members in enumerate(_PHONETIC_CLASSES)
    )
    class_ids = split(
        translate(string["value"], "".join(_PHONETIC_CLASSES), class_digits), ""
    ).cast("array<int>")
    return string.withField("symbols", symbols).withField("sounds", class_ids)


def _compute_test_scores(string: Column) -> Column:
    symbols = string["symbols"]
    alphabet_size = length(string["alphabet"])
    n = size(symbols).cast("double")

    def array_sum(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    def sum_adjacent_pairs(pair_fn, items: Column = symbols) -> Column:
        num_pairs = size(items) - 1
        return array_sum(
            zip_with(
                F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), pair_fn
            )
        )

    def get_char_class(symbol: Column) -> Column:
        return substring(string["kind_of"], symbol, 1)

    def squared_count(letter: Column) -> Column:
        return (n - octet_length(replace(string["value"], letter))) ** 2

    chi_squared = (
        array_sum(transform(split(string["alphabet"], ""), squared_count))
        * alphabet_size
        / n
        - n
    )
    same_class_prob = string["two_alike"]
    class_changes = sum_adjacent_pairs(
        lambda left, right: (get_char_class(left) != get_char_class(right)).cast(
            "double"
        )
    )
    changes_variance = (n - 1) * same_class_prob * (1 - same_class_prob) + 2 * (
        n - 2
    ) * (string["three_alike"] - same_class_prob**2)
    symbol_mean = (alphabet_size + 1) / 2
    lag_product_sum = sum_adjacent_pairs(
        lambda left, right: (left - symbol_mean) * (right - symbol_mean)
    )
    transition_score = sum_adjacent_pairs(
        lambda left, right: string["log_ratios"][left * len(_PHONETIC_CLASSES) + right],
        string["sounds"],
    )
    letter_score = array_sum(
        transform(symbols, lambda symbol: string["letter_ratios"][symbol - 1])
    )
    return struct(
        string["encoding"].alias("encoding"),
        size(symbols).alias("length"),
        (
            (chi_squared - (alphabet_size - 1))
            / sqrt(2 * (alphabet_size - 1) * (1 - 1 / n))
        ).alias("uniformity"),
        (
            (class_changes - (n - 1) * (1 - same_class_prob)) / sqrt(changes_variance)
        ).alias("runs"),
        (
            lag_product_sum / ((alphabet_size * alphabet_size - 1) / 12) / sqrt(n - 1)
        ).alias("serial"),
        (transition_score + letter_score).alias("spelling"),
    )
