"""Normalize free text for comparison."""

from __future__ import annotations


def _normalize_nfc(text: str) -> str:
    """Normalize to Unicode NFC using Spark's bundled ICU, as there is no built-in function. ASCII is skipped."""
    nfc_expr = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"
    return f"IF(octet_length({text}) > length({text}), {nfc_expr}, {text})"


def normalize_text(text: str) -> str:
    """Normalize text to NFC, lowercase it, and collapse and trim whitespace."""
    return rf"trim(regexp_replace(lower({_normalize_nfc(text)}), '[ \t\r\n]+', ' '))"
