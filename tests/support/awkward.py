"""Generators for small random tables with a high rate of edge cases.

IDs and IP addresses are heavily duplicated, timestamps fall on or near window boundaries, arrival
sequence numbers disagree with poll order, and any field can be null. All data is synthetic,
including the accounts, passwords and attack strings.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from wardlake.sources.responses import ALERT_KEYS, AUDIT_KEYS, SENSOR_KEYS
from wardlake.triage.alerts import WEAK_PASSWORD

_EXTERNAL_IPS = [f"198.18.0.{host}" for host in (0, 1, 2, 3, 4, 15, 16)]
_PRIVATE_IPS = ["10.9.0.1", "10.9.0.2", "10.9.0.3", "172.31.255.255", "192.168.0.1"]
_EDGE_CASE_IPS = [
    "198.018.0.1",
    "172.32.0.0",
    "127.0.0.1",
    "1.2.3",
    " 198.18.0.1",
    "1.2.3.4\n",
    "::1",
    "",
]
_SOURCE_IPS = ["203.0.113.77"] * 14 + _EXTERNAL_IPS * 2 + _PRIVATE_IPS + _EDGE_CASE_IPS
_TARGET_IPS = ["10.9.0.1"] * 8 + _PRIVATE_IPS + ["198.18.0.1", "10.9.0.256", ""]
_ALERT_NAMES = [
    "XSS",
    "XSS",
    "xss",
    "SQL注入",
    WEAK_PASSWORD,
    f"{WEAK_PASSWORD} ",
    "",
    "*",
]
_PATHS = ["/", "/a", "/A", "/b/c", "/d.php", "/公告", "/e", "/f", ""]
_QUERY_STRINGS = [
    "",
    "",
    "?",
    "?id=1+UNION%20select",
    "?f=..%2F%252e%",
    "?q=%3cScRiPt%E4",
    "?x=/y?z",
]
_BODIES = ["", "\t a'b \u3000\n", "x=%27+or+%27", "line one\r\nline two", "\x1f../"]
_COORDINATES = ["120.250", "-0.5", "90", "-180.0", "180.1", "1e1", "None", "", "5."]
_DOMAINS = [f"site{number}.test" for number in range(14)] + [
    "SITE1.test",
    " site2.test",
    " ",
]
_LINK_TEXTS = _DOMAINS + [""] * 5
_EMAILS = ["a@owner.test", "A@Owner.TEST \r", "b@owner.test", "withheld", ""]
_BOUNDARY_OFFSETS = [
    0,
    0,
    1,
    -1,
    299,
    300,
    1800,
    1801,
    3600,
    -3600,
    3601,
    -3601,
    43_200,
    86_400,
    -86_399,
]
_TIME_FORMATS = ["%F %T"] * 12 + ["%FT%T.999", "2024-02-30 %T", "%F"]
_STATUSES = ["200", "204", "404", "404", "0404", "2000", "200 OK", "1" * 10]
_SENSOR_RESPONSES = ["update success", "ok: update success."] * 3 + [
    "Update Success",
    1,
]
_FEED_DAY = datetime(2024, 2, 2, tzinfo=UTC)
_STORE_DAY = datetime(2024, 1, 30, tzinfo=UTC)


class _RandomDataGenerator(random.Random):
    def pick(self, values: list) -> object:
        return None if self.random() < 0.06 else self.choice(values)

    def near(self, base_time: datetime, day_offsets: list[int]) -> datetime:
        seconds = self.choice(_BOUNDARY_OFFSETS) + self.choice(
            [0, 0, self.randrange(-4000, 4000)]
        )
        return base_time + timedelta(
            self.choice(day_offsets), seconds, self.choice([0, 0, 999_999])
        )

    def numbers(self, count: int) -> list[int]:
        return self.sample(range(-50, 10**6), count)

    def time_text(self, polled_at: datetime) -> str | None:
        event_time = polled_at - timedelta(
            seconds=self.choice([*_BOUNDARY_OFFSETS, *range(0, 3600, 170)])
        )
        time_format = self.pick(_TIME_FORMATS)
        return time_format and event_time.strftime(time_format)

    def record(self, arrival_seq: int) -> dict:
        offset = (
            self.choice([-3, -1, -1, 0, 0, 0, 2]) * 43_200
            + self.randrange(-14, 14) * 300
        )
        polled_at = _FEED_DAY + timedelta(seconds=offset + self.choice([0] * 9 + [17]))
        event_id = str(self.randrange(250))
        return {
            **self.details(),
            "arrival_seq": arrival_seq,
            "polled_at": polled_at,
            "event_id": self.pick([event_id] * 12 + [f"0{event_id}", "", "9" * 19]),
            "event_time": self.time_text(polled_at),
            "alert_name": self.pick(_ALERT_NAMES),
            "category": self.pick(_ALERT_NAMES),
            "signature": self.pick(["rule 1", ""]),
            "payload": self.pick(["FTP账户:a:b", "账户POP3账户：c", "IMAP", ""]),
            "dst_port": self.pick(["80", ""]),
            "uri": self.pick([self.choice(_PATHS) + self.choice(_QUERY_STRINGS)]),
            "status_code": self.pick(_STATUSES),
            "direction": self.pick(["10"] * 6 + ["01"]),
        }

    def details(self) -> dict:
        return {
            "src_ip": self.pick(_SOURCE_IPS),
            "dst_ip": self.pick(_TARGET_IPS),
            "longitude": self.pick(_COORDINATES),
            "latitude": self.pick(_COORDINATES),
            "geo_address": self.pick(["A, B", "O'Place", "某市", ""]),
            "service": self.pick(["ftp", "FTP", ""]),
            "username": self.pick(["user1", "user2", ""]),
            "passwd": self.pick(["made-up-1", "made-up-2", ""]),
            "http_method": self.pick(
                ["GET", "GET", "HEAD", "POST", "POST", "POST", "PUT", "get"]
            ),
            "request_body": self.pick(_BODIES),
        }

    def stored_rows(self, count: int, first_id: int) -> list[dict]:
        return [
            {
                **self.details(),
                "event_id": str(first_id + index),
                "row_id": row_id,
                "event_time": self.pick([self.near(_STORE_DAY, [-6, -2, 0, 0, 0, 1])]),
                "attack_type": self.pick(_ALERT_NAMES),
                "status_code": self.pick([200, 299, 300, 401, 403, 404]),
                "url": self.pick(
                    [f"10.9.0.1:80{self.choice(_PATHS)}{self.choice(_QUERY_STRINGS)}"]
                ),
            }
            for index, row_id in enumerate(self.numbers(count))
        ]

    def response(self, response_id: int) -> tuple:
        feed = self.choice(["alert", "alert", "audit", "sensor", "Alert"])
        keys = {"audit": AUDIT_KEYS, "sensor": SENSOR_KEYS}.get(feed, ALERT_KEYS)
        records = [self.record(0) | {"dst_port": 80} for _ in range(self.randrange(12))]
        items = [
            {key: record[name] for name, key in keys.items()} for record in records
        ]
        items = self.choice([items] * 12 + [0, [*items, None], [*items, 5], {}])
        envelope = {
            "code": self.choice([0] * 12 + [0.0, "0", 1, None, False]),
            "desc": self.choice(_SENSOR_RESPONSES),
            "data": {"data": items},
            "list": items,
        }
        body = json.dumps(
            envelope, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [body[:-1], f"{body}]", f"{body},{body}", f"[{body}]", "", " "]
        return (
            response_id,
            feed,
            self.record(0)["polled_at"],
            self.pick([body] * 15 + malformed),
        )

    def lookups(self, count: int) -> list[dict]:
        rows = [
            {
                "lookup_id": lookup_id,
                "fetched_at": _STORE_DAY - timedelta(self.choice([0, 6, 7])),
                "ip": self.pick(_SOURCE_IPS[13:]),
                "domain_name": self.pick(_DOMAINS),
                "html": self.pick(
                    [build_result_page(self.choices(_LINK_TEXTS, k=self.randrange(4)))]
                ),
                "title": self.pick(["", "Title\nin two lines"]),
                "whois_text": self.pick([self.whois_text()] * 3 + [""]),
            }
            for lookup_id in self.numbers(count)
        ]
        return rows + rows[:5]

    def whois_text(self) -> str:
        lines = [
            "Registrar Email: desk@names.test",
            "Note: no Registrant Email: decoy@owner.test",
            f"\u3000 registrant EMAIL:\t{self.choice(_EMAILS)}",
            f"Registrant Email: {self.choice(_EMAILS)}",
            f"Registrar: {self.choice(['Names', ''])}",
            f"Creation Date: {self.choice(['2024-01-02T03:04:05Z', '2019-02-30', 'long ago'])}",
        ]
        return "\n".join(self.sample(lines, 5))


def build_result_page(domains: list[str]) -> str:
    """Build a reverse-lookup page with a header and one result row per domain."""
    rows = (
        f'<li class="ReLists"><div>1</div><div><a>{name}</a></div></li>'
        for name in domains
    )
    header = '<li class="head"><div>#</div><div><a>header</a></div></li>'
    return f'<html><body><br><ul class="ResultListWrap">{header}{"".join(rows)}</ul></body></html>'


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table in a dataset, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    responses = list(map(rng.response, rng.numbers(120)))
    allowlist = [
        "198.18.0.0/31",
        "\t198.18.0.0/31\r",
        "198.018.0.0/31",
        "198.18.0.1",
        "10.0.0.0/08",
    ]
    invalid_lines = [
        "198.18.0.3/30",
        "198.18.0.4/33",
        "198.18.0.15/",
        "# note",
        "\u3000",
        "a\rb",
    ]
    banlist = [
        "203.0.113.77",
        "203.0.113.77\xa0",
        "198.18.0.1",
        "10.9.0.1",
        "1.2.3",
        "8.8.8.8",
        "",
    ]
    return {
        "alert_feed": list(map(rng.record, rng.numbers(500))),
        "http_audit": list(map(rng.record, rng.numbers(900))),
        "sensor_feed": list(map(rng.record, rng.numbers(200))),
        "feed_responses": responses + responses[:10],
        "stored_attacks": rng.stored_rows(400, first_id=230),
        "stored_requests": rng.stored_rows(700, first_id=220),
        "stored_credentials": rng.stored_rows(150, first_id=-130),
        "allowlist_lines": [(line,) for line in allowlist + invalid_lines],
        "banlist_lines": [(line,) for line in banlist],
        "reverse_ip_pages": rng.lookups(50),
        "site_titles": rng.lookups(25),
        "whois_records": rng.lookups(40),
    }
