"""Column encryption compatible with salted SHA-1 keys and AES/ECB/PKCS#5.

The 16-byte AES key is the first 16 bytes of SHA-1 over the UTF-8 bytes of the
salt followed by the passphrase.  Values are UTF-8 encoded, enciphered with
AES-128 in ECB mode with PKCS#5 padding and written as standard Base64 without
line breaks.  All of it runs as built-in Spark expressions (no Python UDF).

ECB enciphers equal values to equal ciphertexts, which is what makes the
stored form comparable, and also what leaks equality; it is therefore an
explicit compatibility mode (``mode="ECB"``) and the functions default to GCM,
which uses a random nonce per value.  Pass the passphrase as a Column (for instance from a secret
store) rather than a literal if it must not appear in query plans and logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def derive_key(passphrase: Column | str, salt: Column | str) -> Column:
    """First 16 bytes of SHA-1(salt || passphrase) as a binary AES-128 key."""
    digest = F.sha1(F.encode(F.concat(_col(salt), _col(passphrase)), "UTF-8"))
    return F.unhex(F.substring(digest, 1, 32))


def encrypt(value: Column, key: Column, mode: str = "GCM") -> Column:
    """Base64 ciphertext of the UTF-8 text ``value``; null stays null."""
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    cipher = F.aes_encrypt(F.encode(value, "UTF-8"), key, F.lit(mode), F.lit(padding))
    return F.regexp_replace(F.base64(cipher), r"[\r\n]", "")


def decrypt(cipher_text: Column, key: Column, mode: str = "GCM") -> Column:
    """Text of a Base64 ciphertext; null when it is not valid under ``key``."""
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    raw = F.try_to_binary(cipher_text, F.lit("base64"))
    plain = F.try_aes_decrypt(raw, key, F.lit(mode), F.lit(padding))
    # A wrong key can leave valid padding around bytes that are no text.
    return F.try_validate_utf8(plain.cast("string"))


def encrypt_columns(df, columns: list[str], passphrase: Column | str, salt: Column | str,
                    mode: str = "GCM", suffix: str = ""):
    """Encrypt each named column in place (or into ``<name><suffix>``)."""
    key = derive_key(passphrase, salt)
    for c in columns:
        df = df.withColumn(c + suffix, encrypt(F.col(c), key, mode))
    return df


def decrypt_columns(df, columns: list[str], passphrase: Column | str, salt: Column | str,
                    mode: str = "GCM", suffix: str = ""):
    """Decrypt each named column in place (or into ``<name><suffix>``)."""
    key = derive_key(passphrase, salt)
    for c in columns:
        df = df.withColumn(c + suffix, decrypt(F.col(c), key, mode))
    return df
