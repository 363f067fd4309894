"""Repair a corrupt JSON log file by truncating it after the last complete entry and closing its brackets.

Spark's JSON functions detect malformed input but do not report the error position, so this step runs in Python.
"""

import json
import re
from collections.abc import Iterator

import pandas as pd

_SPACE = r"[ \t\r\n]*"
_FIRST_CITY = re.compile(rf'{_SPACE}\{{{_SPACE}(?=")')
_NEXT_CITY = re.compile(rf'{_SPACE}\]{_SPACE},{_SPACE}(?=")')
_LIST_START = re.compile(rf"{_SPACE}:{_SPACE}\[")
_FIRST_ENTRY = re.compile(rf"{_SPACE}(?=\{{)")
_NEXT_ENTRY = re.compile(rf"{_SPACE},{_SPACE}(?=\{{)")


def close_logs(texts: pd.Series) -> pd.Series:
    """Repair each log, keeping the complete entries before the first parse error, or return null if there are none."""
    return texts.map(_repair_truncated_json)


def _repair_truncated_json(text: str) -> str | None:
    end = max(_entry_end_offsets(text), default=None)
    return None if end is None else text[:end] + "]}"


def _entry_end_offsets(text: str) -> Iterator[int]:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    try:
        city_match = _FIRST_CITY.match(text)
        while city_match and (
            list_match := _LIST_START.match(
                text, decoder.raw_decode(text, city_match.end())[1]
            )
        ):
            end = list_match.end()
            entry_match = _FIRST_ENTRY.match(text, end)
            while entry_match:
                end = decoder.raw_decode(text, entry_match.end())[1]
                yield end
                entry_match = _NEXT_ENTRY.match(text, end)
            city_match = _NEXT_CITY.match(text, end)
    except (ValueError, RecursionError):
        return


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON.")
