"""Strict parsing of untrusted JSON, as SQL fragments for :mod:`skyledger.functions.parsing`.

By default, ``from_json`` ignores trailing content after the first value and coerces numbers and objects into string
fields. :class:`JsonObject` detects both cases within the JVM. Valid input takes one parse and one lightweight scan;
only ambiguous input is parsed again. The parser's limits on string length, number length, nesting depth and field name
length are lifted, so no record is rejected for its size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_OPTIONS_SQL = f"map({', '.join(f'{name!r}, {value!r}' for name, value in (_STRICT_OPTIONS | UNLIMITED_PARSER_OPTIONS).items())})"

# The limit on field name length is not configurable, so well-formed names of at least this length are replaced with
# empty names. No field we read has a name this long. The pattern also matches every other string and preserves it in
# its two capture groups.
_LONG_NAME_THRESHOLD = 10_000
_CHARACTER_PATTERN = r"""[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}"""
_STRING_PATTERN = rf""""(?:(?:{_CHARACTER_PATTERN}){{{_LONG_NAME_THRESHOLD},}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))("?)"""

# Matches strings that may have been coerced from a number (even one that overflows a double), boolean, object or array.
_MAYBE_NON_STRING_PATTERN = (
    r'\A([{\[]|(true|false|-?[0-9][-+.0-9eE]*|"?-?Infinity"?)\z)'
)


@dataclass(frozen=True)
class JsonObject:
    """A string column that is expected to contain exactly one JSON object.

    The SQL fragments returned by its other methods are only valid inside :meth:`read`.

    Attributes:
        column: The string column.
        members: The fields to read, in struct DDL syntax. A field of the wrong type is read as null and does not
            affect the others.
    """

    column: str
    members: str

    def read(self, result_expr: str) -> str:
        """Parse the JSON once and evaluate ``result_expr`` against it."""
        schema = f"content struct<{self.members}>, complete boolean, faulty string"
        # Detect trailing content: after a value, an object allows only a comma or a brace, and a single-element array
        # only a bracket. This scan uses the default parser limits and returns null for oversized or malformed input.
        is_single_value = f"json_array_length({_wrap_in_array(self.column)}) = 1"
        text = f"if(is_alone IS NULL, {self._tamed()}, {self.column})"
        body = _let("parsed", _from_json(_wrapped("json_text"), schema), result_expr)
        return _let("is_alone", is_single_value, _let("json_text", text, body))

    def is_object(self) -> str:
        """Check whether the input is a single well-formed object with no trailing content."""
        is_single_value = f"coalesce(is_alone, {_is_well_formed(_wrapped(_wrap_in_array('json_text')))})"
        is_well_formed = f"parsed.faulty IS NULL OR {_is_well_formed('parsed.faulty')}"
        return f"((parsed.complete AND parsed.content IS NOT NULL AND {is_single_value} AND ({is_well_formed})) IS TRUE)"

    def numbers_fit(self) -> str:
        """Check whether every numeric field is missing, null or an integer that fits its declared type."""
        return "(parsed.faulty IS NULL)"

    def member(self, path: str) -> str:
        """Return a parsed field. A non-string value in a string field is returned as its JSON text."""
        return f"parsed.content.{path}"

    def string(self, path: str) -> str:
        """Return a field's value if it is a JSON string, otherwise null."""
        return f"if({self.is_other_than_string(path)}, NULL, {self.member(path)})"

    def is_other_than_string(self, path: str) -> str:
        """Check whether a field declared as a string holds a value of another type."""
        # Mark every string field value with a leading space. Any other inserted space falls between tokens.
        marked_json = r"""regexp_replace(json_text, r':\s*+"', '$0 ')"""
        *parents, name = path.split(".")
        fields = (
            "".join(f"{parent}: struct<" for parent in parents)
            + f"{name}: string"
            + ">" * len(parents)
        )
        is_unmarked = f"NOT startswith({_from_json(marked_json, f'struct<{fields}>')}.{path}, ' ')"
        return f"(({self.member(path)} RLIKE r'{_MAYBE_NON_STRING_PATTERN}') IS TRUE AND ({is_unmarked}) IS TRUE)"

    def _tamed(self) -> str:
        """Sanitize the input to avoid non-configurable parser limits without changing the validation result.

        This covers long field names and deeply nested values in string fields, which the parser would copy. Such a
        field gets a placeholder number, and its nested value moves to a field with an empty name.
        """
        string_fields = dict.fromkeys(re.findall(r"(\w+): string", self.members))
        name_pattern = "|".join(
            "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name)
            for name in string_fields
        )
        shortened_json = (
            f"""regexp_replace({self.column}, r'{_STRING_PATTERN}', '"$1$2')"""
        )
        return rf"""regexp_replace({shortened_json}, r'"(?:{name_pattern})"\s*+:(?=\s*+[{{\[])', '$0 0,"":')"""


def _wrap_in_array(text: str) -> str:
    return f"concat('[', {text}, ']')"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _wrapped(text: str) -> str:
    """Wrap JSON in an envelope object. Truncated or malformed input stops the parser before ``complete``."""
    return f"""concat('{{"content":', {text}, ',"complete":true}}')"""


def _is_well_formed(envelope: str) -> str:
    """Check syntax only, by parsing the envelope without reading any content fields."""
    return f"{_from_json(envelope, 'complete boolean')}.complete"


def _from_json(text: str, schema: str) -> str:
    return f"from_json({text}, '{schema}', {_OPTIONS_SQL})"
