"""SQL expression builders for arithmetic on sensor readings and integer timestamps."""


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('infinity'))"


def finite_or_null(value: str) -> str:
    """Cast to double, preserving the binary value; null if it is not finite."""
    return f"if({is_finite(value)}, double({value}), null)"


def float_to_decimal_double(value: str) -> str:
    """Convert a float to a double via its shortest decimal representation, so that 21.3 stays 21.3.

    Below 8192, floats are less than 0.001 apart, so a three-decimal number that round-trips is that
    representation. This covers nearly all readings without building a string. For extreme magnitudes,
    Java before version 19 prints an extra digit, so increasing precisions are tried instead.
    """
    rounded = f"rint({value} * 1000D) / 1000D"
    formats = ", ".join(f"'%.{digits}e'" for digits in range(9))
    candidates = f"transform(array({formats}), pattern -> double(format_string(pattern, double({value}))))"
    return f"""CASE WHEN abs({value}) < 8192F AND float({rounded}) = {value} THEN {rounded}
        WHEN abs({value}) NOT BETWEEN 1e-7F AND 1e7F THEN filter({candidates}, d -> float(d) = {value})[0]
        ELSE double(string({value})) END"""


def format_double_array(doubles: str) -> str:
    """Format an array as ``[12.5, 1.0E7, NaN, null]``, using the fewest digits that round-trip.

    Java before version 19 misprints some doubles beyond 2^53, such as 2e23, so those are reformatted.
    """
    candidates = "transform(array('%.14e', '%.15e', '%.16e'), pattern -> format_string(pattern, v))"
    reformatted = rf"regexp_replace(filter({candidates}, text -> double(text) = v)[0], r'(?<!\.)0*e\+', 'E')"
    element = f"if(abs(v) > {2**53}D AND {is_finite('v')}, {reformatted}, string(v))"
    has_large_values = (
        f"array_max({doubles}) > {2**53}D OR array_min({doubles}) < -{2**53}D"
    )
    return f"if({has_large_values}, string(transform({doubles}, v -> {element})), string({doubles}))"


def floor_to(value: str, step: int) -> str:
    """Round an integer toward negative infinity to a multiple of ``step``; null on overflow."""
    return f"try_subtract({value}, pmod({value}, {step}L))"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({value}) div {divisor}L - int(({value}) % {divisor}L < 0))"


def unbiased_skewness(skewness: str, n: str) -> str:
    """Correct population skewness for sample size; null for fewer than three values."""
    return f"if({n} < 3, null, ({skewness}) * sqrt({n} * ({n} - 1D)) / ({n} - 2))"


def unbiased_kurtosis(kurtosis: str, n: str) -> str:
    """Correct population excess kurtosis for sample size; null for fewer than four values."""
    corrected = f"(({n} + 1) * ({kurtosis}) + 6) * ({n} - 1) / (({n} - 2D) * ({n} - 3))"
    return f"if({n} < 4, null, {corrected})"
