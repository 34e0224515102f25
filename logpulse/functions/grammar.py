"""The access-log grammar, noise rules and field checks, as Spark column expressions.

A line is split into fields by one regular expression, evaluated by the JVM's regex
engine inside whole-stage code generation. The expression is anchored at the start of
the line only, so text after the duration is ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log layout: ip port <skipped> [time <skipped> "method target protocol" status size
# "referrer" "agent" "<skipped>" duration. Group 6 takes a leading "HTTP" off the protocol.
ACCESS_LINE_PATTERN = (
    r'^(\S+?) (\S+?) .*?\[(\S+?) .*?"(\S+?) (.+?) (HTTP)*(\S+?)" (\S+?) (\S+?) "(.*?)" "(.+?)" ".*" (\S+)'
)

# Capture groups of ACCESS_LINE_PATTERN, by field name.
FIELD_GROUPS = {
    "ip": 1,
    "port": 2,
    "time_text": 3,
    "method": 4,
    "target": 5,
    "protocol": 7,
    "status_text": 8,
    "size_text": 9,
    "referrer": 10,
    "user_agent": 11,
    "duration_text": 12,
}

# Default host of the login service whose requests are noise.
DEFAULT_LOGIN_HOST = "auth.example"

# Default route whose targets all fold into one endpoint (matched against the raw target).
DEFAULT_COLLAPSED_ROUTE = "api.example/v2/transactions/"


def noise_rules(login_host: str = DEFAULT_LOGIN_HOST) -> list[tuple[str, str]]:
    """The ten noise rules as regular expressions, in the order they are tried.

    Each pattern must match the whole raw target, query string included, case-sensitively.
    ``noise_checks`` states the same rules as string tests, which is how they run.
    """
    host = login_host.replace(".", r"\.")
    return [
        ("login", rf".*{host}/cryptologin.*"),
        ("image", r".*\.(jpg|gif|png)"),
        ("health", r".*hc\.html"),
        ("status_page", r".*server-status.*"),
        ("favicon", r".*favicon\.ico"),
        ("robots", r".*robots\.txt"),
        ("beacon", r".*checkout/metrics/(info|save)\.jhtml"),
        ("path_param", r".*;.*"),
        ("markup", r".*</pre>.*"),
        ("stray_quote", r'/.*".*'),
    ]


def noise_checks(target: Column, login_host: str = DEFAULT_LOGIN_HOST) -> list[tuple[str, Column]]:
    """The ten noise rules as plain string tests on the raw target, in order.

    A target never holds a line terminator (the grammar's ``.`` excludes them), so a
    whole-string match of ``.*x`` is exactly "ends with x", ``.*x.*`` is "contains x" and
    ``/.*".*`` is "starts with / and contains a quote". String tests avoid the regex engine.
    """

    def ends(*suffixes: str) -> Column:
        out = target.endswith(suffixes[0])
        for suffix in suffixes[1:]:
            out = out | target.endswith(suffix)
        return out

    return [
        ("login", target.contains(f"{login_host}/cryptologin")),
        ("image", ends(".jpg", ".gif", ".png")),
        ("health", ends("hc.html")),
        ("status_page", target.contains("server-status")),
        ("favicon", ends("favicon.ico")),
        ("robots", ends("robots.txt")),
        ("beacon", ends("checkout/metrics/info.jhtml", "checkout/metrics/save.jhtml")),
        ("path_param", target.contains(";")),
        ("markup", target.contains("</pre>")),
        ("stray_quote", target.startswith("/") & target.contains('"')),
    ]


# Redirect statuses: the status text is "30" and one digit (304 is dropped, 310 kept).
REDIRECT_PATTERN = r"30[0-9]"

# The written time of a request: day, English month abbreviation, year and wall clock.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# Minute bucket and its five-minute and hourly coarsenings.
BUCKET_FORMAT = "yyyyMMddHHmm"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def whole(pattern: str) -> str:
    """Anchor a pattern so that ``rlike`` (a search) behaves as a whole-string match."""
    return rf"^(?:{pattern})\z"


def rewrite_line(line: Column) -> Column:
    """The line rewritten to its fields joined by newlines, in one regex evaluation.

    No group can hold a newline (they are built from ``\\S`` and ``.``, which exclude it),
    so splitting on it is exact. A line outside the grammar takes the pattern's second
    branch, which captures nothing, and becomes newlines only; a matching line starts with
    its address, which is never empty and never a newline.
    """
    groups = "\n".join(f"${g}" for g in FIELD_GROUPS.values())
    either = "^(?:" + ACCESS_LINE_PATTERN[1:] + r"(?s:.*)|(?s:.*))"
    return F.regexp_replace(line, F.lit(either), F.lit(groups))


def fields_of(rewritten: Column) -> Column:
    """The fields of a rewritten line as an array of strings; null when it did not match."""
    return F.when(~rewritten.startswith("\n"), F.split(rewritten, "\n", -1))


def field(parts: Column, name: str) -> Column:
    return parts.getItem(list(FIELD_GROUPS).index(name))


def is_integer_text(text: Column, sql_type: str) -> Column:
    """True when the text is a whole number that fits ``sql_type`` (int or bigint)."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast(sql_type).isNotNull()


# Shape of a written time: two-digit day, three-letter month, four-digit year, clock.
TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_time(text: Column) -> Column:
    """Wall-clock time read as a timestamp in the session zone; null when not a real date."""
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def endpoint_of(target: Column, collapsed_routes: list[str]) -> Column:
    """Normalised endpoint: the target up to its first '?', with collapsed routes folded.

    A raw target that wholly matches ``route.*`` becomes ``route`` itself.
    """
    out = F.substring_index(target, "?", 1)
    for route in reversed(collapsed_routes):
        pattern = whole(re.escape(route) + ".*")
        out = F.when(target.rlike(pattern), F.lit(route)).otherwise(out)
    return out
