"""Small test tables covering edge cases. All values, including the log lines, are synthetic.

The data includes full-range 64-bit IDs, a hot key holding a third of each table, duplicate rows, tied
timestamps, timestamps in a daylight saving time gap, and nulls in every nullable column.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq

from nearshelf.sources import tables
from tests.support import make_arrow_table

FILES_PER_TABLE = 3

START_TIME = datetime(2026, 3, 8, 1, 58)
CATEGORIES = ["tea"] * 5 + [
    "Tea",
    " tea",
    "",
    None,
    "a/b",
    "décor",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
    "7",
]
PRICES = [20.0, 20.000001, 0.0, -3.0, nan, None, inf, 35.0, 35.0]
TEXTS = ["kettle"] * 6 + [
    None,
    "electronics",
    "",
    " ",
    "Kettle",
    "café",
    "café",
    "\U0001fad6",
    "～",
    "y" * 900,
]
SERVICES = ["slow", "slow", "optimized-v1", "optimized-v2", "optimized-v2", "Slow"]


class EdgeCaseGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.normal = np.random.default_rng(7).standard_normal
        self.topics = self.normal((6, 384))
        self.common = self.near_topic()
        self.row_ids = self.ids(240)
        self.request_ids = self.ids(150)
        self.run_ids = self.ids(14)

    def pick(self, *choices):
        return self.random.choice(choices)

    def ids(self, count):
        boundary_ids = [-(2**63), 2**63 - 1, 2**53 + 1, 2**53 + 2, -4097, -4096]
        return self.random.sample(boundary_ids + list(range(-5, count - 11)), count)

    def moment(self):
        days = self.pick(0, 0, 0, 1, 3)
        return START_TIME + timedelta(
            days, self.pick(0, 3600, 7 * 3600) + 10 * self.random.randrange(40)
        )

    def near_topic(self):
        return np.round(self.pick(*self.topics) + 0.7 * self.normal(384), 2)

    def vector(self):
        invalid_vectors = [
            None,
            [],
            [1.0] * 383,
            [1.0] * 385,
            *([value] + [1.0] * 383 for value in (None, nan, inf, -inf)),
        ]
        draw = self.random.random()
        if draw < 0.1:
            return self.pick(*invalid_vectors)
        if draw < 0.14:
            return [0.0] * 384
        if draw < 0.47:
            return (self.common * self.pick(1, 1, 2, 0.25)).tolist()
        return self.near_topic().tolist()

    def product(self):
        return {
            "product_id": self.product_id(),
            "name": self.pick(
                None, "", ' "quoted"\nname ', "kettle", "Thé vert", "z" * 2000
            ),
            "category": self.pick(*CATEGORIES),
            "price": self.pick(
                self.pick(*PRICES), round(self.random.uniform(5, 90), 2)
            ),
            "embedding": self.vector(),
        }

    def product_id(self):
        return (
            f"prod_{self.pick(0, self.random.randrange(40), self.random.randrange(40))}"
        )

    def redelivered(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[3]] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def products(self):
        rows = [{"row_id": row_id, **self.product()} for row_id in self.row_ids]
        # Use a random walk to build a chain of near-duplicates whose endpoints are dissimilar.
        embedding = self.near_topic()
        for row in rows[:25]:
            embedding = embedding + 0.27 * np.linalg.norm(
                embedding
            ) / 384**0.5 * self.normal(384)
            row["embedding"] = embedding.tolist()
        return rows

    def product_updates(self):
        def make_update(update_id):
            row_id = self.pick(
                self.row_ids[0],
                self.pick(*self.row_ids),
                self.pick(*self.row_ids[:30], 900, 901, 902),
            )
            op = self.pick(*["upsert"] * 7, "delete", "delete", "UPSERT", "")
            return {
                "update_id": update_id,
                "row_id": row_id,
                "op": op,
                "changed_at": self.moment(),
                **self.product(),
            }

        return self.redelivered([make_update(update_id) for update_id in self.ids(120)])

    def saved_queries(self):
        rows = [
            {
                "query_id": query_id,
                "query": self.pick(*TEXTS),
                "query_vec": self.vector(),
                "category": self.pick(
                    None, "unheard of", self.pick(*CATEGORIES), self.pick(*CATEGORIES)
                ),
                "min_price": self.pick(None, None, nan, -inf, 0.0, 35.0, 80.0),
                "top_k": self.pick(None, -1, 0, 1, 3, 50, 2**31 - 1),
            }
            for query_id in self.ids(40)
        ]
        rows[0]["query_vec"] = [0.0] * 384
        return rows

    def list_centroids(self):
        centroids = [self.near_topic().tolist() for _ in range(9)]
        centroids += [centroids[0], [0.0] * 384, [nan] * 384, [1.0]]
        return [
            {"list_id": list_id, "centroid": centroid}
            for list_id, centroid in zip(self.ids(13), centroids)
        ]

    def search_requests(self):
        self.requests = [
            {
                "request_id": request_id,
                "requested_at": self.moment(),
                "service": self.pick(*SERVICES),
                "query": self.pick(
                    *TEXTS, *(f"text {self.random.randrange(30)}" for _ in range(4))
                ),
                "caller_id": self.pick(None, 2**63 - 1, self.random.randrange(40)),
            }
            for request_id in self.request_ids
        ]
        return self.redelivered(self.requests)

    def hit(self, position):
        hit = {
            "product_id": self.product_id(),
            "name": self.pick("kettle", 'a "b"\n\\', "é\U0001fad6"),
            "category": self.pick(*CATEGORIES),
            "price": self.pick(35, 35.0, 49.99, 49.99, 1e21, 20, 100.5, 60.25),
            "similarity": self.pick(*[0.9 - position / 20] * 9, 0.5),
        }
        if self.random.random() < 0.15:
            hit[self.pick(*hit, "extra")] = self.pick(
                None, 7, "7", "NaN", True, [1], {"price": 1}
            )
        return self.pick(*[hit] * 30, None, 5, "text", [hit], {})

    def body(self):
        results = [
            self.hit(position)
            for position in range(self.pick(0, 1, 2, 3, 9, 10, 10, 11))
        ]
        metadata = {
            "query": self.pick(*TEXTS, 12),
            "total_time": self.pick(
                "0.412s", "12s", "0.5", "1e3s", "fast", "NaNs", "0.4s\n", 0.4, None
            ),
            "num_results": self.pick(
                *[len(results)] * 4, 10, str(len(results)), None, 2.5
            ),
            "optimization": self.pick("v1", "v2", None, 2),
        }
        payload = json.dumps(
            {"results": results, "metadata": self.pick(*[metadata] * 8, None, "none")}
        )
        malformed_bodies = [
            payload[:-1],
            payload[: len(payload) // 2],
            f"{payload} x",
            payload + payload,
            f"{payload},1]",
            f"[{payload}]",
        ]
        unexpected_bodies = ["", "null", "<html></html>", '{"detail": "gone"}']
        unexpected_bodies += ['{"results": {}}', '{"results": "[]"}', "{'results': []}"]
        return self.pick(
            *[payload] * 7,
            f" {payload}\n",
            None,
            self.pick(*malformed_bodies),
            self.pick(*unexpected_bodies),
        )

    def response_log(self):
        def make_response(response_id):
            request = self.pick(
                self.requests[0],
                self.pick(*self.requests),
                self.pick(*self.requests[:25]),
            )
            delay = self.pick(-0.000001, 0, 0.25, 0.25, 12, 30, 30.000001, 400)
            return {
                "response_id": response_id,
                "request_id": self.pick(*[request["request_id"]] * 20, 5000),
                "served_at": request["requested_at"] + timedelta(seconds=delay),
                "service": self.pick(
                    request["service"], "optimized-v1", "optimized-v2"
                ),
                "http_status": self.pick(200, 200, 299, 199, 300, 500, None),
                "body": self.body(),
            }

        return self.redelivered(
            [make_response(response_id) for response_id in self.ids(300)]
        )

    def load_runs(self):
        return [
            {
                "run_id": run_id,
                "started_at": self.pick(START_TIME, self.moment()),
                "build": self.pick("2.9.0", "2.10.0", "2.10.0", "2.11", "", None),
                "concurrent_requests": self.pick(1, 5, 5, 5, 20, 0),
                "iterations": self.pick(3, None),
                "catalog_size": self.pick(1000, 1000, 1000, 2**40, 0, None),
            }
            for run_id in self.run_ids[:-2]
        ]

    def latency_samples(self):
        def make_sample(sample_id):
            service = self.pick(*SERVICES * 3, "canary", "instant")
            started_at = self.moment()
            base_latency = round(self.random.lognormvariate(0, 1.5), 6)
            latency = self.pick(
                *[base_latency] * 8,
                1.0,
                1.0,
                1.0,
                1 + base_latency / 2**30,
                inf,
                inf,
                inf,
                inf,
            )
            latency = self.pick(
                *[latency] * 40,
                None,
                nan,
                -inf,
                0.0,
                -0.5,
                2.0**-10,
                0.125,
                10.0,
                2.0**29,
                1e-7,
            )
            return {
                "sample_id": sample_id,
                "run_id": self.pick(
                    self.run_ids[0],
                    self.pick(*self.run_ids),
                    self.pick(*self.run_ids[3:]),
                ),
                "service": service,
                "endpoint": self.pick("/a", "/a", "/B", "/～", "/\U0001fad6", None),
                "query": self.pick(*TEXTS),
                "iteration": self.pick(1, 1, 2, 3, 0, None),
                "started_at": started_at,
                "received_at": started_at + timedelta(self.pick(0, 0, 0, 1, 2, -1)),
                "latency_s": {"canary": inf, "instant": 0.0}.get(service, latency),
                "connect_ms": self.pick(0, 0, 1, 9, None),
                "wait_ms": self.pick(self.random.randrange(900), None),
                "http_status": self.pick(200, 200, 200, 299, 199, 404, 500, None),
                "body_bytes": self.pick(1400, 2**31 - 1, None),
            }

        return self.redelivered([make_sample(sample_id) for sample_id in self.ids(900)])

    def message(self):
        seconds = self.pick(
            "0.100", "0.100", "0.000", "12.5", f"{self.random.random():.3f}"
        )
        indent = self.pick("", "  ")
        label = self.pick("Embedding", "Lookup", "a (b)", "")
        step_line = f"{indent}Step 1 ({label}):{self.pick('', '   ')}{seconds}s"
        total_line = f"  Total time:   {seconds}s"
        query = self.pick(
            "a+b",
            "",
            "caf%C3%A9",
            "%2B%26",
            "%FF%C3",
            "%ED%A0%80",
            "%4",
            "%+1",
            "%zz",
            "é",
            "a=b?c",
        )
        edge_case_targets = [
            f"/a%20b?subquery=x&query={query}&query=z",
            "/find",
            "/x&query=1",
        ]
        target = self.pick(*[f"/find?query={query}"] * 3, *edge_case_targets)
        client_host = self.pick("203.0.113.9", "[::1]")
        status = self.pick("200 OK", "404 Not Found")
        access_line = f'INFO:   {client_host}:401 - "GET {target} HTTP/1.1" {status}'
        noise_lines = [
            None,
            "",
            f"{step_line}\n",
            f"\t{step_line}",
            "Step 1 (x): 5s",
            f"{total_line} ",
            "breakdown:",
        ]
        noise_lines += [access_line[:40], f" {access_line}"]
        header_line = (
            self.pick("Fast", "Fast", "fast", "", "Two\nlines") + " breakdown:"
        )
        return self.pick(
            header_line,
            step_line,
            step_line,
            step_line,
            total_line,
            access_line,
            self.pick(*noise_lines),
        )

    def console_lines(self):
        lines_per_process = {2**63 - 1: 400, -1: 150, 0: 60, 5: 1}
        return self.redelivered(
            [
                {
                    "process_id": process_id,
                    "line_no": line_no,
                    "logged_at": self.moment(),
                    "message": self.message(),
                }
                for process_id, num_lines in lines_per_process.items()
                for line_no in range(1, num_lines + 1)
                if self.random.random() > 0.05
            ]
        )


ALL_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.Table)
]


def write_edge_case_tables(data_dir):
    """Write each table as a multi-file Parquet directory under ``data_dir`` and return ``data_dir`` as a string."""
    generator = EdgeCaseGenerator()
    for table in ALL_TABLES:
        rows = getattr(generator, table.name)()
        path = data_dir / f"{table.name}.parquet"
        path.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                make_arrow_table(table, rows[part::FILES_PER_TABLE]),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)
