"""Small edge-case test tables. All names, hosts, addresses and malformed lines are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import count, cycle
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from batchyard.plans.history.events import EVENT_SCHEMA
from batchyard.plans.history.trace import REPORT_SCHEMA
from batchyard.runtime.arrow import to_arrow_batch, arrow_schema

START = datetime(2025, 3, 9, 4, 59, 58, tzinfo=UTC)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a ",
    "A",
    "é",
    "😀",
    "\uffff",
    r"\N",
    "a\\",
    "t\tb",
    "l\nb",
    '"q"',
    "\u2028",
]


def _timestamp_at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def _add_row_ids(rows, start=-5, step=3):
    return [(row_id, *row) for row_id, row in zip(count(start, step), rows)]


def _stores():
    return [
        (
            "CA",
            ["dog-kibble_9", "cat_fish_7", "bait", None, "x_"],
            "CA,Vela,US,36.5,-119.25",
        ),
        ("NY", ["fish-salt lick_3", "rope, braided_12"], "NY,,US,42,-75,annex"),
        ("AK", ["nothing priced"], "AK,Nome,US,64.5,-165.4"),
        ("AZ", [], "AZ,Yuma,US,north,-114"),
        ("TX", ["pâté_5"], "TX,Waco,US,31.5,-97.1"),
        ("CO", ["hay_2"], "CO,Vail,US, 39,-106"),
        ("OR", ["hay_2"], "OR,Bend,US,44,-121"),
        ("CT", ["hay_2"], None),
    ]


def _purchases():
    rng = Random(1)
    store_codes = [
        "storeCode_CA",
        "storeCode_NY",
        "storeCode_TX_annex",
        "storeCode_AK",
        "x_OR",
        "s_CO",
    ]
    # 'Aa' and 'BB' have the same hash.
    customers = [
        (code, first_name, "lee")
        for code in store_codes
        for first_name in ("Aa", "BB", "zoë", "😀")
    ]
    products = [
        "dog-kibble",
        "Aa",
        "BB",
        "pâté",
        "hay",
        "rope, braided",
        "",
        "mat",
        "bowl",
    ]
    sales = [(*rng.choice(customers), rng.choice(products)) for _ in range(170)]
    sales += [(*customers[0], "dog-kibble")] * 90
    sales += [(text, text, text, text) for text in EDGE_CASE_TEXTS]
    sales += [
        (code, "ann", "lee", "dog-kibble") for code in (None, "_", "s_", "s_ZZ", "s_CT")
    ]
    sales += [
        ("s_CA", None, "lee", "hay"),
        ("s_CA", "ann", None, "hay"),
        ("s_CA", "a", "b", None),
    ]
    time_offsets = cycle(
        [0, 0.5, 1, 2, None, 86_400 * 23 - 18_000, -1.8e9 - 0.5, 3600, 2, 7, 7]
    )
    prices = cycle(
        [1.5, -0.0, 0.0, None, float("nan"), float("inf"), -2.0, 1.5, 9.0, 3.25]
    )
    txn_numbers = cycle([None, -7, 0, 88, 88, 41, 2])
    return [
        (
            code,
            next(txn_numbers),
            first_name,
            last_name,
            _timestamp_at(next(time_offsets)),
            next(prices),
            product,
        )
        for code, first_name, last_name, product in sales
    ]


def _pos_lines():
    valid_line = (
        "Till,storeCode_CA,7\tann,lee,Wed Apr 09 10:15:00 EDT 2025,9.50,rope, braided"
    )
    replacements = [
        ("", ""),
        ("\t", ""),
        ("\t", "\t\t"),
        ("braided", "braided\textra"),
        ("braided", "é" * 480),
        ("Till,", ""),
        (",7", ",7,8"),
        (",7", ",+7"),
        (",7", "," + "9" * 19),
        (",7", ",٧"),
        ("ann", ""),
        ("_CA", "_"),
        ("Apr 09", "Feb 29"),
        ("Apr 09 10:15", "Mar 09 02:30"),
        ("15:00", "15:60"),
        ("10:15:00", "24:00:00"),
        ("Wed Apr", "WED APR"),
        ("EDT", "GMT-04:00"),
        ("9.50", "9."),
        ("9.50", "-0"),
        ("9.50", "1e3"),
        ("rope", "\\N\\"),
    ]
    lines = [valid_line.replace(*replacement) for replacement in replacements] + [
        "",
        "\t",
        ",,,\t,,,,,",
        valid_line,
    ]
    lines += [
        f"Till,{code},1\t{first_name},{last_name},date,price,{product}"
        for code, _, first_name, last_name, _, _, product in _purchases()[:260]
    ]
    return _add_row_ids(zip(cycle(["a b+c%20.txt", "a b+c%20.txt", "_é=1.gz"]), lines))


def _history_lines():
    counters = (
        r"{(g\\))(G)[(n)(N)(5)][(m\\\\)(M)(-2)][(n)(N)(6)]}{(h)()}{(g\\))(G)[(k)()(1)]}"
    )
    first_file_lines = [
        'Meta VERSION="1" .',
        r'Job JOBID="j" USER="a" USER="b" JOBNAME="say \"X=\"1\" \\" EMPTY="" .',
        'Job COUNTERS="{(old)(O)[(n)(N)(1)]}" REDUCE_COUNTERS="{(g)(G)[(n)(N)(1)]" .',
        rf'Job COUNTERS="{counters}" MAP_COUNTERS="{{(g\\))(G)[(n)(N)(4)][(z)(Z)(9)]}}" .',
        r'Task TASKID="t" SPLITS=" /r1/n1 ,/r2/n1,bare,,/r1/n\.2,/r/x/y" HOSTNAME="/no/no" .',
        'MapAttempt TASK_ATTEMPT_ID="a" TASK_TYPE="MAP" START_TIME="1000" HOSTNAME=" /no/no" .',
        'MapAttempt TASK_ATTEMPT_ID="a" TASK_STATUS="FAILED" HOSTNAME="/r1/n3" ERROR="boom',
        "",
        "\tat é \\",
        'somewhere" FINISH_TIME="soon" .',
        'MapAttempt TASK_ATTEMPT_ID="a" TASK_STATUS="KILLED" .',
        'ReduceAttempt HOSTNAME="/r9/cut" ERROR="never',
        "ends",
    ]
    second_file_lines = [
        "",
        'noise a-b="1" .',
        '" .',
        'Job COUNTERS="" .',
        'Job COUNTERS="" .',
        'A="x\\" .',
    ]
    interleaved = [
        *enumerate(first_file_lines),
        *((i + 0.5, line) for i, line in enumerate(second_file_lines)),
    ]
    return _add_row_ids(
        (".two" if position % 1 else "one", line)
        for position, line in sorted(interleaved)
    )


def _history_events():
    events = []

    def add_event(event_type, job_id, seconds, **fields):
        event_no = 10 * len(events)
        events.append(
            dict(fields, event_no=event_no, event_type=event_type, job_id=job_id)
        )
        events[-1]["event_time"] = _timestamp_at(seconds)

    def make_counters(**amounts):
        return [
            dict(group_name="g", counter_name=name, amount=amount)
            for name, amount in amounts.items()
        ]

    add_event(
        "JOB_SUBMITTED",
        "j1",
        0,
        job_info=dict(job_name="streamjob1.jar", queue_name="main"),
    )
    add_event("JOB_INITED", "j1", 2, job_info=dict(total_maps=2, total_reduces=4))
    add_event("JOB_PRIORITY_CHANGED", "j1", 3, job_info=dict(priority="HIGH"))
    add_event("JOB_SUBMITTED", "j2", 9, job_info=None)
    add_event(
        "JOB_INITED", "j2", 8.9995, job_info=dict(total_maps=None, total_reduces=-1)
    )
    add_event("JOB_INITED", "j3", -86_400 * 20)
    add_event("JOB_INITED", "j4", None)
    hosts = cycle(["/r1/n1", "/r2/n1", "/r1/n2", "/r3/n3", "bare", "", None, "/r1/"])
    outcomes = cycle(
        ["SUCCESS", "SUCCESS", "FAILED", "SUCCESS", "KILLED", "SUCCESS", None]
    )
    errors = cycle([*EDGE_CASE_TEXTS, None, ",", "\\,", ""])
    durations = cycle(
        [0, 0.0009, -0.0001, 3725, 61, None, 600.0005, 7, 90_000, 3600, 700_000]
    )
    for i in range(60):
        job_id, task_type = ("j1" if i % 5 else "j2"), (
            "MAP",
            "MAP",
            "REDUCE",
            "SETUP",
        )[i // 2 % 4]
        task = dict(task_id=f"t{i // 2}" if i % 13 else None, task_type=task_type)
        attempt = dict(task, attempt_id=f"t{i // 2}_{i % 2}" if i % 17 else None)
        add_event(
            "TASK_STARTED",
            job_id,
            0,
            split_hosts=" /r1/n1 ,bare,/r2/n9" if i % 3 else None,
            **task,
        )
        if i % 11:
            add_event("ATTEMPT_STARTED", job_id, 0, **attempt)
        for _ in range(1 if i % 7 else 2):
            result = dict(
                outcome=next(outcomes),
                host_path=next(hosts),
                shuffle_end=_timestamp_at(i % 9),
            )
            result["error_text"] = next(errors)
            add_event("ATTEMPT_FINISHED", job_id, next(durations), **attempt, **result)
        counters = make_counters(
            REDUCE_INPUT_RECORDS=i * i - 30, HDFS_BYTES_READ=9, MAP_INPUT_BYTES=8
        )
        counters += make_counters(
            MAP_OUTPUT_BYTES=i % 5, FILE_BYTES_WRITTEN=9, MAP_INPUT_BYTES=None
        )
        result = dict(outcome="SUCCESS", counters=counters if i % 9 else None)
        add_event("TASK_FINISHED", job_id, 5, **task, **result)
    add_event("JOB_FINISHED", "j1", 3602, outcome="FAILED")
    add_event("JOB_FINISHED", "j1", 90_002, outcome="SUCCESS")
    add_event("JOB_FINISHED", "j2", None)
    columns = arrow_schema(EVENT_SCHEMA).names
    return [
        tuple(map(event.get, columns))
        for event in events + events[::4] + events[12:13] * 40
    ]


def _attempt_reports():
    counter_names = [
        "hdfs.bytes-read",
        "HDFS_BYTES_READ",
        "Map output bytes",
        "HDFS_BYTES_WRITTEN",
        None,
    ]
    reports = []
    for i in [*range(0, 70, 2), *range(0, 70, 3)]:
        counters = [
            ("g", name, i + j if i % 4 else None)
            for j, name in enumerate(counter_names)
        ]
        attempt_key = "j1" if i % 5 else "j2", f"t{i // 2}_{i % 2}"
        reports.append(
            (
                *attempt_key,
                _timestamp_at(len(reports)),
                counters[i % 3 :] if i % 7 else None,
            )
        )
    return _add_row_ids(reports)


def _node_logs():
    daemon_prefix = "2025-03-07 20:53:43,027 WARN a.B+c: "
    system_prefix = "Mar  7 21:05:01 n1 "
    messages = [
        "n1.grid.example failed blk_-1 blk_1blk_01, timeout timeout ",
        "a..b.grid.example x.gridXexample.grid.example grid example.grid.example -.grid.example",
        "from /192.0.2.1:7 1234.1.2.3456 1.2.3.4.grid.example 1.2.3.4.5.6.7.8",
        "read  /a/b:c /9 x/y hdfs://n2.grid.example:8/p hdfs://h/p/q:r \u2028é 😀",
        "a." * 3000 + " " + "/x" * 3000,
    ]
    prefixes = {"daemon": daemon_prefix, "system": system_prefix}
    lines = [
        (log_kind, prefix + message)
        for log_kind, prefix in prefixes.items()
        for message in messages
    ]
    lines += [
        ("daemon", "x 2025-02-30 01:02:03.999  s:\tfailed"),
        ("daemon", "2025-03-09 02:30:60,000 FATAL s: no such second"),
        ("daemon", "2025-03-09 02:30:00,000 ERROR s: a  failed\fb"),
        ("daemon", system_prefix + "wrong kind"),
        ("system", "Feb 99999999999 00:00:00 h :x"),
        ("system", "Dec 031 23:59:59  failed"),
        ("other", daemon_prefix + "unknown kind"),
        ("daemon", ""),
        ("system", "timeout"),
    ]
    files = [
        ("n1.grid.example", "a b+c%41=[é].log"),
        ("n1.grid.example", ".hidden.log"),
        ("n1.grid.example", "messages.bak"),
        ("_n2.grid.example", "a.log"),
        ("n3.grid.example", "_x=1.log"),
        ("n3.grid.example", "messages"),
        ("n3.grid.example", "Messages.LOG"),
    ]
    rows = [
        (
            *file_key,
            log_kind,
            i % 3 * 10,
            _timestamp_at(86_400 * 6 if i % 5 == 0 else 0),
            line,
        )
        for i, (file_key, (log_kind, line)) in enumerate(zip(cycle(files), lines * 2))
    ]
    return _add_row_ids(
        [
            *rows,
            *rows[:9],
            ("n4.grid.example", "new.log", "daemon", 0, _timestamp_at(1e6), ""),
        ]
    )


def _doc_ops():
    batches = {
        0: [
            "a i One two two",
            "a i again",
            "b ins Été ЖУК 灯里 x²y 12",
            "c insert",
            "",
            " i x",
            "d",
        ],
        2: [
            "a u new",
            "a d",
            "b D kept",
            "c del",
            "z delete",
            "é😀  two spaces ",
            "e upd  x\ty",
        ],
        1: [
            "c update back",
            "e DELETE",
            "f u ...",
            "g i gone",
            "g d text",
            "Aa i x",
            "BB i x",
        ],
    }
    return _add_row_ids(
        (batch_no, line) for batch_no, lines in batches.items() for line in lines
    )


def _page_access():
    urls = ["/"] * 12 + EDGE_CASE_TEXTS + ["a", "a", "😀" * 100, "it's", "c\rr"]
    referrers = cycle([None, "", "/", None, "r\tt", "/", None])
    return [(url, next(referrers), i * i) for i, url in enumerate(urls)]


_KEYS = [b"", b"\0", b"\0\0", b"a", b"ab", b"k" * 900, b"\x7f", b"\x80", b"\xff\xfe"]


def _sort_records():
    rng = Random(2)
    keys = _KEYS + [b"hot"] * 60 + [rng.randbytes(3) for _ in range(110)]
    rng.shuffle(keys)
    file_names = cycle(["big one+"] * 9 + [f"_f{i}" for i in range(11)])
    return _add_row_ids(zip(file_names, keys, cycle([b"", b"\xff\0", b"v", b"v"])))


def _sort_dumps():
    keys_by_file = {
        (1, "input", 0): _KEYS[::-1],
        (1, "output", 0): _KEYS[:4],
        (1, "output", 5): _KEYS[4:],
        (2, "input", 3): [b"a", b"a", b"b", b"\x80"],
        (2, "output", 2): [b"b", b"a", b"a", b"\x80", b"\x7f"],
        (2, "output", 9): [b""],
        (3, "input", 0): [b"x"] * 30,
        (4, "scratch", 0): [b"b", b"a"],
    }
    return _add_row_ids(
        (*file_key, key, key[:2] * 2)
        for file_key, keys in keys_by_file.items()
        for key in keys
    )


def _feed_lines():
    amounts = [
        "007.50",
        "7.5kg",
        "1e3",
        "+4",
        "n/a",
        "-0.0",
        "-.5",
        "-0.55",
        "-10",
        "5.",
        "",
        ".",
    ]
    keys = cycle(
        [
            "z01.b12.7",
            "Z01.B12.7",
            "z01.b12",
            "",
            "é.😀.x",
            " k",
            "z01.b12.7",
            "..",
            "1",
        ]
    )
    lines = [
        f"{next(keys)}\tt:{i % 2}\t{amount}\t00{i}"
        for i, amount in enumerate(amounts * 2)
    ]
    lines += ["", "\t", "k", "1.0", "k\t", "k\t\t", "k\t\t\t3"]
    lines += ["k\ta\t1\t1234567890\td\te\t\tf\t\t"]
    rows = [*zip(cycle([0, 1, 2, 1]), lines), (0, "only0"), (1, "ü"), (2, "only2\tv")]
    rows += [(1, "no0\ta"), (2, "no0\tb"), (7, "no0\tc"), (0, "hot\ta"), (0, "hot\tb")]
    return _add_row_ids([*rows, *[(1, "hot\tsame")] * 110, (2, "hot\tz")])


def _file_listings():
    def get_replica_and_block_counts(size):
        return size % 3 or None, size % 2 or None

    entries = [
        ("same", "st", False, 5, "x"),
        ("unknown", "st", False, 5, None),
        ("new", "s", False, 2 << 20, "x"),
        ("dir", "s", True, 0, None),
        ("gone", "t", False, (2 << 20) + 1, "X"),
        ("huge", "s", False, 1 << 51, "h"),
        ("huge0", "s", False, 0, "z"),
        ("mixed", "s", True, 0, None),
        ("mixed", "t", False, 0, None),
        ("cut", "s", False, 1152, "a"),
        ("cut", "t", False, 1408, None),
        ("stale", "s", False, 7, "a"),
        ("stale", "t", False, 7, "b"),
        ("twice", "sS", False, 1 << 47, "a"),
        ("aside", "o", False, 1, "a"),
        *((f"é/{i}", "s", False, i << 43, str(i)) for i in range(40)),
    ]
    roots = dict(
        s=("source", "/a"), S=("source", "/b"), t=("target", "/t"), o=("old", "/o")
    )
    owners = cycle(
        [None, "unknown", 'r&d   <"x">', "ÉTL__night_SHIFT", "", "b", "c", "d", "e"]
    )
    return [
        (
            path,
            *roots[root_key],
            is_dir,
            size,
            checksum,
            *get_replica_and_block_counts(size),
            START,
            owner,
        )
        for path, root_keys, is_dir, size, checksum in entries
        for root_key, owner in zip(
            root_keys, cycle(["many"]) if "/" in path else owners
        )
    ]


def _documents():
    texts = [
        None,
        "",
        "\n",
        "a\r\nb\rc\n\n",
        " a  b\t\tA \t",
        " \t",
        "a\u00a0b\fc\x0bd\r",
        "é 😀 é",
    ]
    return list(enumerate(texts + texts[3:5]))


def _pages():
    markup = [
        "<p>a\n<p>b</p></p><P>c</P><p></p><p></p><p>open",
        "<p>",
        "</p>",
        None,
        "<p>é😀</p>",
    ]
    return list(enumerate(markup))


TABLES = {
    "stores": (_stores, "state_code string, products array<string>, site string"),
    "purchases": (
        _purchases,
        "store_code string, txn_no bigint, first_name string, last_name string, "
        "sold_at timestamp, price double, product string",
    ),
    "till_lines": (_pos_lines, "line_id bigint, file_name string, line string"),
    "history_lines": (_history_lines, "line_id bigint, file_name string, line string"),
    "history_events": (_history_events, EVENT_SCHEMA),
    "attempt_reports": (_attempt_reports, REPORT_SCHEMA),
    "node_logs": (
        _node_logs,
        "line_id bigint, host_name string, file_name string, log_kind string, byte_pos bigint, "
        "collected_at timestamp, line string",
    ),
    "doc_ops": (_doc_ops, "op_no bigint, batch_no int, line string"),
    "page_access": (_page_access, "url string, referrer string, access_us bigint"),
    "sort_records": (
        _sort_records,
        "record_id bigint, file_name string, rec_key binary, rec_value binary",
    ),
    "sort_dumps": (
        _sort_dumps,
        "record_id bigint, run_id bigint, side string, file_no int, "
        "rec_key binary, rec_value binary",
    ),
    "feed_lines": (_feed_lines, "line_id bigint, feed_no int, line string"),
    "file_listings": (
        _file_listings,
        "rel_path string, side string, root_dir string, is_dir boolean, size_bytes bigint, "
        "checksum string, replicas int, block_count int, modified_at timestamp, owner_name string",
    ),
    "lineitem": (
        lambda: [
            (None, 1),
            (1, None),
            (1, -3),
            (1, 10),
            (1, 9),
            (-2, 2**40),
            *[(1, 9)] * 20,
        ],
        "l_suppkey bigint, l_partkey bigint",
    ),
    "orders": (
        lambda: [
            (1, 1, "F", 0.005, datetime(1995, 1, 1), "1-URGENT"),
            (2, 1, "O", -3.0, datetime(1995, 1, 1, 0, 0, 0, 1), "é"),
            (3, 1, None, float("nan"), None, None),
            (4, 1, "F", 1e15, None, ""),
        ],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string",
    ),
    "documents": (_documents, "doc_id bigint, text string"),
    "pages": (_pages, "page_id bigint, html string"),
}


def write(folder, empty=False):
    """Write each table to ``folder`` as Parquet. If ``empty`` is set, write only the schemas."""
    for name, (make_rows, schema) in TABLES.items():
        batch = to_arrow_batch([] if empty else make_rows(), arrow_schema(schema))
        pq.write_table(pa.table(batch), folder / f"{name}.parquet")
