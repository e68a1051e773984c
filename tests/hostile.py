"""Generate small input tables full of edge cases: ties, nulls, duplicates, boundary values and unusual strings.

All data, including the malformed messages, is synthetic.
"""

import json
import random
from datetime import timedelta

from rowtide.schema import ANNOUNCEMENT_PREFIX, EVENT_TYPES
from tests.support import (
    START,
    announcement,
    as_json,
    make_delivery,
    marker,
    write_tables,
)

# U+FF5F and U+1F600 sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
IDS = ["HOT"] * 12 + [
    "A",
    "a",
    " A",
    "A ",
    "",
    " ",
    "é",
    "É",
    "\uff5f",
    "\U0001f600",
    "L" * 31,
    "\U0001f600" * 30,
]
IDS += [f"C{i}" for i in range(14)]
TEXTS = [
    None,
    "",
    "\0",
    "x",
    'say "hi"\r\n',
    "\uff5f",
    "\U0001f600",
    "{}",
    " {}\n",
    "{} x",
    "[{}]",
    "null",
    "N",
]
SEQUENCES = [
    None,
    -1,
    0,
    7,
    2_000_000_000,
    2_000_000_001,
    3_000_000_000,
    4_000_000_000,
    4_500_000_000,
]
SEQUENCES += [4_500_000_001, 4_600_000_000, 5_000_000_000, 5_000_000_001]
EVENT_NUMBERS = [None, 0, 1, 1, 1, 2, 2, 2, 3, 4, 2**31 - 1, -(2**31)]
TYPES = [
    *EVENT_TYPES * 6,
    None,
    "INSERT",
    " Delete ",
    "\tinsert",
    "\u0130NSERT",
    "truncate",
]
NUMBER_REPRESENTATIONS = [
    "7",
    "-007",
    7.0,
    -0.0,
    7.5,
    "7.0",
    "",
    " 7",
    "7\n",
    "\u0667",
    True,
    [7],
    2**31,
    "9" * 20,
]
FLAGS = [
    None,
    "",
    "{}",
    '{"ContractOperations":{}}',
    '{"ContractOperations":[]}',
    '{"ContractOperations":{"A":"tr',
]
FLAGS += [
    '{"ContractOperations":{"A":"true","a":"TRUE","":null}}',
    '{"ContractOperations":{"B":"false"},"x":1}',
]


def make_id_list_payloads(field_name):
    def make_payload(*ids):
        return json.dumps({field_name: [{"ID": item_id} for item_id in ids]})

    valid = [
        make_payload(),
        make_payload("P1"),
        make_payload("P1", "P2", "P1"),
        make_payload("", None, "p1"),
        make_payload("P3", "P2"),
    ]
    edge_cases = [
        None,
        "",
        "{}",
        f'"{make_payload("P9")}"',
        make_payload("P9")[:-2],
        make_payload("P9") * 2,
        f"[{make_payload('P9')}]",
    ]
    edge_cases += [
        json.dumps({field_name: value})
        for value in (None, {"ID": "P9"}, [{}, None, {"id": "P9"}, {"ID": "P4"}])
    ]
    return valid * 3 + edge_cases


PAYLOAD_CHOICES = {
    "product_ids": make_id_list_payloads("ProductIDs"),
    "service_ids": make_id_list_payloads("ServiceIDs"),
    "contract_info_assets": TEXTS,
    "contract_operations": FLAGS,
    "channels": TEXTS,
    "applicable_location": [None],
    "tags": TEXTS,
}


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.common_payloads = [self.fresh_payload() for _ in range(3)]

    def fresh_payload(self):
        return {name: self.pick(choices) for name, choices in PAYLOAD_CHOICES.items()}

    def payload(self):
        base_payload = self.pick(self.common_payloads)
        return self.pick(
            [
                base_payload,
                {**base_payload, "tags": self.pick(TEXTS)},
                self.fresh_payload(),
            ]
        )

    def position(self):
        return {
            "log_sequence": self.pick(SEQUENCES),
            "event_number": self.pick(EVENT_NUMBERS),
        }

    def record(self):
        return {
            "log_domain": self.pick([0, 0, None]),
            "server_id": self.pick([1, 2, 2, 3, 3, 3, 3, 3, 3, None]),
            **self.position(),
            "epoch_seconds": self.pick(
                [None, 0, -5, 1, 1_740_787_000, 2**31 - 1, 2**31]
            ),
            "event_type": self.pick(TYPES),
            "contract_id": self.pick([*IDS, None]),
            **self.payload(),
        }

    def records(self, count):
        """Generate random records, plus consecutive complete updates across servers with chained key changes."""
        records = [self.record() for _ in range(count)]
        for sequence in range(4_700_000_000, 4_700_000_025):
            log_position = {"log_sequence": sequence, "server_id": self.pick([1, 2])}
            for event_number, event_type in ((1, "update_before"), (2, "update_after")):
                image = {
                    "event_number": event_number,
                    "event_type": event_type,
                    "contract_id": self.pick("MNOP"),
                }
                records.append({**self.record(), **log_position, **image})
        return self.with_repeats(records)

    def text(self, change):
        encoded = as_json(change)
        if self.random.random() < 0.75:
            return self.pick(
                [
                    encoded,
                    encoded,
                    as_json(change, Extra=self.pick(TEXTS), contract_id="x"),
                    f"\r\n{encoded}\t",
                ]
            )
        numeric_field = self.pick(["sequence", "event_number", "timestamp", "domain"])
        raw_value = self.pick(NUMBER_REPRESENTATIONS)
        malformed = [
            encoded[:-9],
            encoded * 2,
            f"{encoded},{encoded}",
            f"{encoded},",
            f"[{encoded}]",
            f"{encoded} ack 3",
            f"{encoded}}}",
        ]
        edge_cases = [
            None,
            "",
            " null\n",
            "NULL",
            "\u00a0",
            "{}",
            "42",
            '"ping"',
            "relay gave up",
            f"\ufeff{encoded}x",
        ]
        pretty_json = json.dumps(
            json.loads(encoded), indent=1, sort_keys=True, ensure_ascii=False
        )
        return self.pick(
            [
                as_json(change, **{numeric_field: raw_value}),
                self.pick(malformed),
                self.pick(edge_cases),
                pretty_json,
            ]
        )

    def announcement(self):
        columns = [
            ("Tags", "text", -1),
            ("Tags", "varchar", 9),
            ("Extra", "int", None),
            ("extra", "int", 4),
        ]
        text = announcement(
            *self.random.sample(
                [*columns, ("Extra", "int", 4), (None, "int", 1)], self.pick(range(5))
            )
        )
        edge_cases = [
            text[:-3],
            f"{text} x",
            text.replace(": ", ":"),
            text.replace(" ", "\n"),
            f"{ANNOUNCEMENT_PREFIX} 1}}",
        ]
        return self.pick(
            [text, text, text.replace("[", "[7, null, ", 1), self.pick(edge_cases)]
        )

    def seconds(self):
        """Return a time offset. Offsets often tie, or differ by exactly two or thirty minutes, or a microsecond more."""
        day = self.pick([-1, 0, 0, 0, 1, 2, 9])
        return (
            86_400 * day
            + 1_800 * self.pick(range(5))
            + 120 * self.pick([0, 0, 1, 2])
            + self.pick([0, 0, 0, 1e-6])
        )

    def moment(self):
        return START + timedelta(seconds=self.seconds())

    def with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def topic(self):
        texts = [self.text(change) for change in self.records(400)] + [
            self.announcement() for _ in range(25)
        ]
        offsets = self.random.sample(range(2**33, 2**33 + len(texts) + 40), len(texts))
        rows = [
            make_delivery(*message, self.pick([0, 0, 1, 2**40]), self.seconds())
            for message in zip(texts, offsets)
        ]
        clean_partition = [
            make_delivery(text, offset, 5)
            for offset, text in enumerate([None, announcement()])
        ]
        return self.with_repeats(rows + clean_partition)

    def commit(self):
        return {
            "topic_partition": self.pick([0, 1, 9]),
            "consumer_group": self.pick(["replica", "Replica", "audit"]),
            "next_offset": 2**33 + self.pick([0, 200, 400, 9_000]),
            "committed_at": self.moment() - timedelta(days=self.pick([0, 0, 0, 3])),
        }

    def markers(self):
        """Generate commit markers with event counts that are too low, too high or correct. Some transactions have none."""
        sequences = [*SEQUENCES[2:], *range(4_700_000_003, 4_700_000_030)]
        return [
            marker(sequence, self.pick([0, 1, 2, 2, 2, 5]))
            | {"arrived_at": self.moment()}
            for sequence in sequences
        ]

    def stored_row(self):
        is_deleted = self.pick([False, False, True])
        return {
            "contract_id": self.pick(IDS),
            **self.payload(),
            **self.position(),
            "is_deleted": is_deleted,
        }

    def send(self, send_id):
        contract_id = self.pick([*IDS, "lost"])
        return {
            "send_id": send_id,
            "run_id": send_id // 9,
            "contract_id": contract_id,
            "sent_at": self.moment(),
        }

    def request(self, request_id):
        contract_id = self.pick([*IDS, None, "unknown"])
        return {
            "request_id": request_id,
            "contract_id": contract_id,
            "as_of_sequence": self.pick(SEQUENCES),
        }


def write_edge_case_tables(output_dir, seed=1):
    generator = EdgeCaseGenerator(seed)
    day_without_writes = {"file_day": START.date() + timedelta(days=5)}
    archive = [
        {**change, "file_day": generator.moment().date()}
        for change in generator.records(250)
    ]
    return write_tables(
        output_dir,
        change_topic=generator.topic(),
        change_records=[*archive, day_without_writes],
        replica_state=generator.with_repeats(
            [generator.stored_row() for _ in range(70)]
        ),
        source_contracts=[
            {"contract_id": key, **generator.payload()}
            for key in [*sorted(set(IDS))[:-4], "only here"]
        ],
        sent_contracts=generator.with_repeats(
            [generator.send(send_id) for send_id in range(150)]
        ),
        lookup_requests=generator.with_repeats(
            [generator.request(request_id) for request_id in range(-5, 120)]
        ),
        offset_commits=generator.with_repeats([generator.commit() for _ in range(60)]),
        commit_markers=generator.with_repeats(generator.markers()),
        evolving_topic=generator.topic(),
    )


def write_empty_tables(output_dir):
    return write_tables(output_dir)
