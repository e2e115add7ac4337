"""Validate the trailing checksums of key and token formats."""

import hashlib
import string
import zlib

# Encoding alphabets in digit order, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_base62_checksum(token: str) -> bool:
    """Check whether the last six characters are the Base62-encoded CRC-32 of the rest."""
    return _decode_base_n(token[-6:], BASE62) == zlib.crc32(token[:-6].encode())


def has_base58_checksum(key: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32_checksum(key: str) -> bool:
    """Verify the Bech32 checksum over the human-readable part and the data after the last `1`."""
    hrp, _, data = key.lower().rpartition("1")
    hrp_bytes = hrp.encode()
    expanded_hrp = [
        *(byte >> 5 for byte in hrp_bytes),
        0,
        *(byte & 31 for byte in hrp_bytes),
    ]
    remainder = 1
    for value in [*expanded_hrp, *map(BECH32.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** n
        for n, digit in enumerate(digits[::-1])
    )
