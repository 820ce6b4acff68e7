"""A keyed permutation of any finite range, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Permutes values under a secret `key`, or applies the inverse if `backward` is set.

    Each `tweak` selects an independent permutation. The round function is SHAKE-256.
    """

    key: bytes = field(repr=False)
    backward: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map an integer in ``range(domain_size)`` one-to-one to an integer in the same range."""
        if not 0 <= value < domain_size:
            raise ValueError("the value lies outside the range")
        modulus = math.isqrt(domain_size - 1) + 1
        secret = hashlib.sha256(self.key).digest()
        while True:
            halves = list(divmod(value, modulus))
            for round_no in (
                reversed(range(_ROUNDS)) if self.backward else range(_ROUNDS)
            ):
                message = f"{tweak}/{domain_size:x}/{round_no}/{halves[1 - round_no % 2]:x}".encode()
                digest = hashlib.shake_256(secret + message).digest(
                    modulus.bit_length() // 8 + 16
                )
                shift = int.from_bytes(digest) * (-1 if self.backward else 1)
                halves[round_no % 2] = (halves[round_no % 2] + shift) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each symbol in its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
