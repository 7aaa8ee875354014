"""Format-preserving keyed permutations, built as SQL expressions (see ``heliolake.functions``)."""

import hashlib
import string

from heliolake.functions.text import let, literal, literal_list

ROUNDS = 10

# Symbols map within their own alphabet. Upper and lower case are aligned to preserve case-insensitive matches.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ẞÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞŸ",
)
SYMBOL_PATTERN = f"[{''.join(_ALPHABETS)}]"


def interleave(separators: str, parts: str) -> str:
    """Return SQL that concatenates separators and parts alternately. Expects one more separator than parts."""
    return f"array_join(zip_with({separators}, {parts}, (gap, part) -> concat(gap, coalesce(part, ''))), '')"


class FeistelCipher:
    """An alternating Feistel network over mixed-radix numbers.

    The two halves are the digits at even and odd positions. Each round adds a keyed SHA-256 hash of one
    half to the other, digit by digit and modulo each radix, so the mapping is a bijection for any radices.
    A tweak selects an independent permutation under the same key.
    """

    def __init__(self, key: str):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = literal(hashlib.sha256(key.encode()).hexdigest())

    def permuted(self, digits: str, radices: str, tweak: str) -> str:
        """Return SQL that encrypts an array of digits, each below its radix, to one with the same radices."""
        other_half = (
            "array_join(filter(state, (digit, place) -> place % 2 != turn % 2), ',')"
        )
        round_hash = (
            f"sha2(concat_ws('|', {self._key}, domain, turn, {other_half}), 256)"
        )
        next_digit = "cast((digit + pmod(xxhash64(mask, place), radices[place])) % radices[place] AS int)"
        next_state = f"transform(state, (digit, place) -> if(place % 2 = turn % 2, {next_digit}, digit))"
        round_expr = let("mask", round_hash, next_state)
        network = f"aggregate(sequence(1, {ROUNDS}), cast({digits} AS array<int>), (state, turn) -> {round_expr})"
        domain = f"concat_ws('|', {tweak}, array_join(radices, ','))"
        return let("radices", radices, let("domain", domain, network))

    def scrambled(self, text: str, tweak: str) -> str:
        """Return SQL that encrypts a string's digits and Latin letters as one block, leaving the rest unchanged."""
        alphabet = f"filter(array({literal_list(_ALPHABETS)}), alphabet -> contains(alphabet, symbol))[0]"
        digits = "zip_with(alphabets, symbols, (alphabet, symbol) -> instr(alphabet, symbol) - 1)"
        permuted = self.permuted(
            digits, "transform(alphabets, alphabet -> length(alphabet))", tweak
        )
        encrypted_symbols = f"zip_with(alphabets, {permuted}, (alphabet, digit) -> substr(alphabet, digit + 1, 1))"
        ciphertext = interleave(
            f"split({text}, {literal(SYMBOL_PATTERN)}, -1)", encrypted_symbols
        )
        with_alphabets = let(
            "alphabets", f"transform(symbols, symbol -> {alphabet})", ciphertext
        )
        return let(
            "symbols",
            f"regexp_extract_all({text}, {literal(SYMBOL_PATTERN)}, 0)",
            with_alphabets,
        )
