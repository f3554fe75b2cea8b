"""Plain-Python statements of the report rules, used as brute-force checks of
the Spark jobs on small inputs. Written for clarity, not speed."""

from __future__ import annotations

import datetime as dt
import re

COLUMNS = [
    "email", "jk", "badmail", "baja", "fecha_envio", "fecha_open", "opens", "opens_virales",
    "fecha_click", "clicks", "clicks_virales", "links", "ips", "navegadores", "plataformas",
]
HEADER = [
    "email", "jk", "Badmail", "Baja", "Fecha envio", "Fecha open", "Opens", "Opens virales",
    "Fecha click", "Clicks", "Clicks virales", "Links", "IPs", "Navegadores", "Plataformas",
]
DATES = {"fecha_envio", "fecha_open", "fecha_click"}
COUNTERS = {"opens", "opens_virales", "clicks", "clicks_virales"}
WS = " \t\n\x0b\f\r"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}")


def split_raw(line: str) -> list[str]:
    """Split on commas outside double quotes, keeping the quotes."""
    fields, cur, in_q, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if in_q and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('""')
                i += 2
                continue
            in_q = not in_q
            cur.append('"')
        elif ch == "," and not in_q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def unquote(raw: str) -> str:
    """Remove quoting: a quote toggles quoted mode, a doubled quote inside is one quote."""
    out, in_q, i = [], False, 0
    while i < len(raw):
        ch = raw[i]
        if ch == '"':
            if in_q and i + 1 < len(raw) and raw[i + 1] == '"':
                out.append('"')
                i += 2
                continue
            in_q = not in_q
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def split_fields(line: str) -> list[str]:
    return [unquote(f) for f in split_raw(line)]


def strip_cr(value: str) -> str:
    return value[:-1] if value.endswith("\r") else value


def is_blank(text: str) -> bool:
    return text.strip(WS) == ""


def header_token(raw: str) -> str:
    return raw.strip(WS + '"﻿')


def is_header(text: str) -> bool:
    return not is_blank(text) and header_token(split_raw(text)[0]).lower() == "email"


def counter(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def report_time(text: str | None) -> dt.datetime | None:
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", text, flags=re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def field_strings(text: str) -> dict[str, str | None]:
    parts = split_fields(text)
    out = {}
    for i, c in enumerate(COLUMNS):
        v = parts[i] if i < len(parts) else None
        out[c] = v if v != "" else None
    return out


def typed(strings: dict[str, str | None]) -> dict:
    out = {}
    for c in COLUMNS:
        v = strings[c]
        out[c] = report_time(v) if c in DATES else counter(v) if c in COUNTERS else v
    return out


def distinct_lines(lines):
    seen = {}
    for f, n, v in lines:
        seen.setdefault((f, n), v)
    return sorted((f, n, v) for (f, n), v in seen.items())


def clean_visits(lines) -> list[dict]:
    rows = []
    for f, n, v in distinct_lines(lines):
        text = strip_cr(v)
        if is_blank(text) or is_header(text):
            continue
        rows.append({"source_file": f, "line_no": n, **typed(field_strings(text))})
    return rows


def visitor_summary(visits, as_of: dt.date) -> dict[str, tuple]:
    acc: dict[str, list] = {}
    for r in visits:
        if r["email"] is None or r["fecha_open"] is None:
            continue
        a = acc.setdefault(r["email"], [None, None, None, 0, 0])
        t = r["fecha_open"]
        a[0] = t if a[0] is None or t < a[0] else a[0]
        a[1] = t if a[1] is None or t > a[1] else a[1]
        if r["opens"] is not None:
            a[2] = (a[2] or 0) + r["opens"]
        if t.year == as_of.year:
            a[3] += 1
            if t.month == as_of.month:
                a[4] += 1
    return {k: tuple(v) for k, v in acc.items()}


def layout(lines, header=HEADER) -> dict[str, dict]:
    files: dict[str, list] = {}
    for f, n, v in distinct_lines(lines):
        files.setdefault(f, []).append((n, strip_cr(v)))
    out = {}
    for f, rows in files.items():
        rows.sort()
        headers = [(n, t) for n, t in rows if is_header(t)]
        data = [t for n, t in rows if not is_blank(t) and not is_header(t)]
        bad_width = sum(1 for t in data if len(split_raw(t)) != len(header))
        first_ok = False
        if headers:
            toks = [header_token(x).lower() for x in split_raw(headers[0][1])]
            first_ok = toks == [h.lower() for h in header]
        first_text = min((n for n, t in rows if not is_blank(t)), default=None)
        accepted = len(headers) == 1 and first_ok and first_text == headers[0][0]
        out[f] = {
            "lineas": len(rows), "encabezados": len(headers), "filas_datos": len(data),
            "filas_ancho_invalido": bad_width, "encabezado_valido": first_ok, "archivo_aceptado": accepted,
        }
    return out


def present(v: str | None) -> bool:
    return v is not None and v not in ("", "-")


def reasons(strings: dict[str, str | None], layout_ok: bool | None = None) -> list[str]:
    out = []
    if layout_ok is not None and not layout_ok:
        out.append("bad_layout")
    e = strings["email"]
    if e is None or not EMAIL.fullmatch(e):
        out.append("bad_email")
    if any(present(strings[c]) and report_time(strings[c]) is None for c in sorted(DATES)):
        out.append("bad_date")
    if any(present(strings[c]) and not re.fullmatch(r"[0-9]{1,9}", strings[c], flags=re.ASCII) for c in COUNTERS):
        out.append("bad_number")
    return out


def validate_records(lines) -> dict[tuple, list[str]]:
    files = layout(lines)
    out = {}
    for f, n, v in distinct_lines(lines):
        text = strip_cr(v)
        if is_blank(text) or is_header(text):
            continue
        width_ok = len(split_raw(text)) == len(HEADER)
        out[(f, n)] = reasons(field_strings(text), files[f]["archivo_aceptado"] and width_ok)
    return out
