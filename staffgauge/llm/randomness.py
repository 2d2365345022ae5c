"""SQL expressions that test whether a token could have been drawn uniformly from its alphabet."""

from string import ascii_lowercase, ascii_uppercase, digits

from staffgauge.functions.expressions import constant, let, literal, record

# Encodings used for keys and tokens, ordered by increasing alphabet size.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Below these lengths, single-case alphabetic tokens are indistinguishable from words. They fall
# back to the next larger alphabet, where the lack of digits is evidence against randomness.
_MIN_LENGTHS = {"lower": 24, "upper": 24}

# The twelve letters that account for about 80% of text in Western European languages.
_COMMON_LETTERS = "adehilnorstu"
_RARE_LETTERS = "".join(
    letter for letter in ascii_lowercase if letter not in _COMMON_LETTERS
)

# Character classes, keyed by the label that represents them in a token's shape.
CHAR_CLASSES = dict(
    d=digits,
    c=_COMMON_LETTERS,
    r=_RARE_LETTERS,
    C=_COMMON_LETTERS.upper(),
    R=_RARE_LETTERS.upper(),
    s="+/-_",
)

_ENCODINGS_SCHEMA = """ARRAY<STRUCT<
    name: STRING, alphabet: STRING, least_length: INT,
    shares: MAP<STRING, DOUBLE>, pairs: DOUBLE, triples: DOUBLE
>>""".replace("\n", "")


def randomness_tests(token: str) -> str:
    """Build a struct expression with the token's inferred ``encoding`` and each test's p-value.

    The tests assume the smallest alphabet that covers the token. The struct is null if none does.

    - ``symbols``, ``classes``: chi-squared tests of symbol frequencies and character class
      frequencies (such as digits and rare letters) against the alphabet.
    - ``runs``: tests that adjacent symbols change class as often as expected by chance.
    - ``serial``: tests that the values of adjacent symbols are uncorrelated.
    """
    encodings = constant(
        [_describe_alphabet(*encoding) for encoding in ALPHABETS.items()],
        _ENCODINGS_SCHEMA,
    )
    matches_encoding = (
        f"length({token}) >= code.least_length AND btrim({token}, code.alphabet) = ''"
    )
    inferred_encoding = f"get(filter({encodings}, code -> {matches_encoding}), 0)"
    class_chars = "".join(CHAR_CLASSES.values())
    class_labels = "".join(label * len(chars) for label, chars in CHAR_CLASSES.items())
    tests = record(
        encoding="code.name",
        symbols=_symbol_uniformity(token),
        classes=_class_uniformity(),
        runs=_runs_test(),
        serial=_serial_correlation(token),
    )
    tests = let(
        "shape",
        f"translate({token}, {literal(class_chars)}, {literal(class_labels)})",
        tests,
    )
    tests = let(
        "n",
        f"double(length({token}))",
        let("k", "double(length(code.alphabet))", tests),
    )
    return let("code", inferred_encoding, f"if(code IS NULL, NULL, {tests})")


def combined_p_value(tests: str) -> str:
    """Combine :func:`randomness_tests` p-values with the Bonferroni bound, valid for dependent tests."""
    return f"least(1D, 4 * least({tests}.symbols, {tests}.classes, {tests}.runs, {tests}.serial))"


def _describe_alphabet(name: str, alphabet: str) -> dict:
    """Return alphabet metadata with the probabilities of each class and of same-class pairs and triples."""
    counts = {
        label: len(set(chars) & set(alphabet)) for label, chars in CHAR_CLASSES.items()
    }
    class_probs = {
        label: count / len(alphabet) for label, count in counts.items() if count
    }
    pair_prob, triple_prob = (
        sum(prob**power for prob in class_probs.values()) for power in (2, 3)
    )
    probabilities = dict(shares=class_probs, pairs=pair_prob, triples=triple_prob)
    return dict(
        name=name,
        alphabet=alphabet,
        least_length=_MIN_LENGTHS.get(name, 0),
        **probabilities,
    )


def _symbol_uniformity(token: str) -> str:
    """Test symbol frequencies, matching three moments since tokens are short relative to the alphabet."""
    squared_count = f"pow(n - length(replace({token}, symbol)), 2)"
    sum_of_squares = f"aggregate(split(code.alphabet, ''), 0D, (total, symbol) -> total + {squared_count})"
    variance = "(2 * (k - 1) * (n - 1) / n)"
    third_moment = "(4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / (n * n))"
    statistic = f"freedom + (k / n * {sum_of_squares} - n - (k - 1)) * sqrt(2 * freedom / {variance})"
    degrees_of_freedom = f"8 * pow({variance}, 3) / pow({third_moment}, 2)"
    return let("freedom", degrees_of_freedom, _chi_squared_tail(statistic, "freedom"))


def _class_uniformity() -> str:
    term = "pow(n - length(replace(shape, class.key)) - n * class.value, 2) / (n * class.value)"
    statistic = (
        f"aggregate(map_entries(code.shares), 0D, (total, class) -> total + {term})"
    )
    return _chi_squared_tail(statistic, "(size(code.shares) - 1)")


def _runs_test() -> str:
    transitions = (
        f"regexp_count(shape, '{'|'.join(f'{label}+' for label in CHAR_CLASSES)}') - 1"
    )
    covariance_term = "2 * (n - 2) * (code.triples - pow(code.pairs, 2))"
    std = f"sqrt((n - 1) * code.pairs * (1 - code.pairs) + {covariance_term})"
    corrected_deviation = (
        f"greatest(abs({transitions} - (n - 1) * (1 - code.pairs)) - 0.5D, 0D)"
    )
    return f"2 * {_normal_tail(f'{corrected_deviation} / {std}')}"


def _serial_correlation(token: str) -> str:
    centred = f"transform(split({token}, ''), symbol -> instr(code.alphabet, symbol) - (k + 1) / 2)"
    merge_expr = "(total, at) -> total + centred[at - 1] * centred[at]"
    lag_product_sum = let(
        "centred", centred, f"aggregate(sequence(1, int(n) - 1), 0D, {merge_expr})"
    )
    return f"2 * {_normal_tail(f'abs({lag_product_sum}) / ((k * k - 1) / 12 * sqrt(n - 1))')}"


def _chi_squared_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = f"2D / (9 * {degrees_of_freedom})"
    cube_root = f"cbrt(greatest({statistic}, 0D) / {degrees_of_freedom})"
    return _normal_tail(f"({cube_root} - 1 + {variance}) / sqrt({variance})")


def _normal_tail(z_score: str) -> str:
    """Approximate the standard normal upper tail with Abramowitz and Stegun formula 26.2.16."""
    polynomial = "t * (0.4361836D + t * (-0.1201676D + t * 0.937298D))"
    tail_prob = f"exp(-z * z / 2) / sqrt(2 * pi()) * {let('t', '1 / (1 + 0.33267D * abs(z))', polynomial)}"
    return let("z", z_score, f"abs(if(z < 0, 1, 0) - {tail_prob})")
