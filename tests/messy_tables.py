"""Generate a small dataset for the standard queries, covering the edge cases the jobs must handle.

All IDs, devices and corrupted values are synthetic. One hot key accounts for about a third of the rows.
Users churn permanently on a given date, so long inactivity predicts churn and gives models a signal to learn.
"""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbtide.functions.days import DayRange, add_days
from ebbtide.queries.inputs import (
    MAIN_APP,
    RAW_DAYS,
    SAVED_WATCH_DAY,
    STORE_DAYS,
    TRACKED_APPS,
)
from tests.builders import MINUTE_MS, epoch_millis

HOT_ID = "placeholder"

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "U001", "x" * 300, "\uff5e", "\U0001f600"]
MODELS = [f"M{i}" for i in range(8)]
EDGE_CASE_MODELS = [None, "", "m1", "M1 ", "Mod\u00e8le", "Mode\u0300le", "M" * 2000]
EDGE_CASE_VERSIONS = [None, "", "beta", "OS \uff17", "OS \u0663.2"]
EDGE_CASE_TIMESTAMPS = [None, 0, -1, -1001, 1_689_000_000, 4_000_000_000_000]
EDGE_CASE_NUMBERS = [None, "", "n/a", "3,0", "NaN", "3d", "\t3", "\uff13", "1e", "."]
MISSING_VALUES = [None, math.nan]

_PARTITION_DAYS = [
    day
    for day in DayRange(STORE_DAYS.first, RAW_DAYS.first)
    if day != date(2023, 5, 10)
]
_REPORT_DAYS = DayRange(date(2023, 6, 19), STORE_DAYS.last)
_RUN_DATES = {
    11: date(2023, 5, 15),
    **dict.fromkeys([9, 12, 13], date(2023, 5, 22)),
    14: date(2023, 7, 8),
}
_INT_COLUMNS = {"platform", "freq", "installed_apps", "rival_apps", "stay_seconds"}


def write_messy_tables(output_dir: Path, users: int = 400) -> None:
    generator = _MessyDataGenerator(users)
    tables = {
        "raw_log": generator.raw_log(),
        "daily_activity": generator.daily_activity(),
        "saved_features": generator.saved_features(),
        "device_info": generator.device_info(),
        "app_features": generator.app_features(),
        "init_use": generator.init_use(),
        "past_scores": generator.past_scores(),
        "session_reports": generator.session_reports(),
        "crash_reports": generator.crash_reports(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows))
        fields = [
            field.with_type(pa.int32()) if field.name in _INT_COLUMNS else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), output_dir / f"{name}.parquet")


class _SimulatedDevice:
    def __init__(self, tdid: str | None, rng: random.Random):
        self.tdid = tdid
        self.model = rng.choice(MODELS)
        self.apps = [MAIN_APP, *rng.sample(TRACKED_APPS[1:], rng.randint(0, 1))]
        self.installed = add_days(STORE_DAYS.first, rng.randint(-60, 55))
        self.quits = add_days(self.installed, rng.randint(20, 70))
        self.resets_id = rng.random() < 0.15


class _MessyDataGenerator:
    def __init__(self, users: int):
        self.rng = random.Random(7)
        self.ids = [*EDGE_CASE_IDS, *[f"u{i:03d}" for i in range(users)]]
        self.handsets = [
            _SimulatedDevice(tdid, self.rng)
            for tdid in [*self.ids, None, *[HOT_ID] * (users // 2)]
        ]
        for device in self.handsets[: len(EDGE_CASE_IDS)]:
            device.installed, device.quits = add_days(STORE_DAYS.first, -30), date.max

    def spoiled(self, value, replacements: list, probability: float = 0.03):
        return (
            self.rng.choice(replacements) if self.rng.random() < probability else value
        )

    def repeated(self, row: dict) -> list[dict]:
        return [row] * self.spoiled(1, [2, 3])

    def visits(self, log_days):
        for log_day in log_days:
            for device in self.handsets:
                if device.installed <= log_day < device.quits:
                    yield from (
                        (log_day, device, app)
                        for app in device.apps
                        if self.rng.random() < 0.6
                    )

    def daily_activity(self):
        for log_day, device, app_key in self.visits(_PARTITION_DAYS):
            shifted_days = [
                add_days(log_day, offset) for offset in (-90, -40, -9, -2, -1, 3)
            ]
            yield from self.repeated(
                {
                    "tdid": self.spoiled(device.tdid, [None], 0.005),
                    "app_key": app_key,
                    "receive_day": self.spoiled(
                        log_day,
                        [None, date(1970, 1, 1), date(1969, 12, 31), *shifted_days],
                    ),
                    "platform": self.spoiled(1, [0, 2], 0.3),
                    "install_day": self.spoiled(
                        device.installed, [date(1970, 1, 1), add_days(log_day, 2)]
                    ),
                    "brand": self.spoiled("B1", [None, "", "B2"], 0.3),
                    "standard_model": self.spoiled(device.model, EDGE_CASE_MODELS),
                    "os_standard_version": self.spoiled(
                        "OS 12.1", EDGE_CASE_VERSIONS, 0.3
                    ),
                    "freq": self.spoiled(
                        self.rng.randint(1, 9),
                        [2**31 - 1 if device.tdid == HOT_ID else 40],
                    ),
                    "log_day": log_day,
                }
            )

    def raw_log(self):
        for log_day, device, app_key in self.visits(RAW_DAYS):
            resets_id = device.resets_id and device.tdid not in (None, HOT_ID)
            start_ms = epoch_millis(
                add_days(log_day, self.spoiled(0, [-31, -30, -3, -2, -1, 1], 0.1)),
                self.rng.randrange(1440),
            )
            for delay_ms in self.rng.sample(
                [0, 30 * MINUTE_MS, 60 * MINUTE_MS + 1, 61 * MINUTE_MS],
                self.rng.randint(1, 3),
            ):
                app_struct = {
                    "app_key": self.spoiled(
                        app_key,
                        [None, "", app_key.lower(), f"{app_key} ", "untracked"],
                        0.2,
                    ),
                    "install_time": self.spoiled(
                        epoch_millis(device.installed, self.handsets.index(device)),
                        EDGE_CASE_TIMESTAMPS,
                    ),
                }
                device_struct = {
                    "brand": "B1",
                    "standard_model": self.spoiled(device.model, EDGE_CASE_MODELS),
                }
                yield from self.repeated(
                    {
                        "tdid": self.spoiled(
                            (
                                f"{device.tdid}-{log_day.day // 4}"
                                if resets_id
                                else device.tdid
                            ),
                            [None],
                        ),
                        "receive_time": self.spoiled(
                            start_ms + delay_ms, EDGE_CASE_TIMESTAMPS
                        ),
                        "platform": self.spoiled(1, [None, 0, 2], 0.1),
                        "app": self.spoiled(app_struct, [None]),
                        "device": self.spoiled(device_struct, [None]),
                        "os": self.spoiled(
                            {
                                "os_standard_version": self.spoiled(
                                    "OS 12.1", EDGE_CASE_VERSIONS
                                )
                            },
                            [None],
                        ),
                        "log_day": log_day,
                        "sub_dir": self.rng.choice(["00", "06"]),
                    }
                )

    def saved_features(self):
        features_by_id = {
            device.tdid: self.user_figures(device) for device in self.handsets
        }
        for i, device in enumerate(self.handsets):
            if device.tdid is not None:
                for model in dict.fromkeys(
                    [device.model, self.spoiled(device.model, EDGE_CASE_MODELS, 0.3)]
                ):
                    yield features_by_id[device.tdid] | {
                        "standard_model": model,
                        "t_alive_time": 8.0 + i,
                    }

    def user_figures(self, device: _SimulatedDevice) -> dict:
        is_retained = (
            device.tdid == HOT_ID
            or device.installed < add_days(SAVED_WATCH_DAY, 4) < device.quits
        )
        record_count = self.rng.randint(3, 12)
        mean_freq = self.rng.randint(2, 20) / 2
        return {
            "tdid": device.tdid,
            "t_mean": 12 / record_count,
            "t_max": self.spoiled(float(self.rng.randint(4, 9)), [19_500.0]),
            "t_min": 1.0,
            "t_var": self.rng.random(),
            "f_mean": mean_freq,
            "f_max": float(self.rng.choice([0, 10, 20])),
            "f_min": 1.0,
            "f_var": 2.0,
            "f_sum": record_count * mean_freq,
            "f_period_active": record_count,
            "f_day_active": record_count * mean_freq / 14,
            "t_near_use_diff": float(
                self.rng.randint(1, 6) if is_retained else self.rng.randint(3, 12)
            ),
        }

    def device_info(self):
        for model in [*MODELS[1:], *MODELS[5:], *EDGE_CASE_MODELS[:5]]:
            row = {
                "standard_model": model,
                "price_range": self.spoiled(
                    float(self.rng.randint(1, 5)), MISSING_VALUES, 0.15
                ),
                "hardware_type": self.spoiled(
                    float(self.rng.randint(-1, 1)), MISSING_VALUES, 0.1
                ),
                "network_type": self.spoiled(
                    float(self.rng.randint(2, 5)), MISSING_VALUES, 0.1
                ),
                "ram": self.spoiled(f"{self.rng.randint(2, 4)} GB", [None, ""], 0.2),
            }
            yield from [row, row] if model == MODELS[2] else [row]

    def app_features(self):
        for tdid in self.side_table_ids():
            yield from self.repeated(
                {
                    "tdid": tdid,
                    "installed_apps": self.spoiled(self.rng.randint(5, 80), [None]),
                    "rival_apps": self.spoiled(self.rng.randint(0, 3), [None]),
                    "game_share": self.spoiled(self.rng.random(), MISSING_VALUES),
                    "social_share": self.spoiled(self.rng.random(), MISSING_VALUES),
                    "top_category": self.spoiled(
                        f"category {self.rng.randrange(50)}", [None, ""]
                    ),
                }
            )

    def init_use(self):
        for tdid in self.side_table_ids():
            raw_freq = self.spoiled(
                self.rng.choice(["3", "3.0", " 4 ", "3.0E1", "+.5", "-2."]),
                EDGE_CASE_NUMBERS,
                0.3,
            )
            yield from self.repeated({"tdid": tdid, "init_use_freq": raw_freq})

    def side_table_ids(self) -> list[str | None]:
        return [None, HOT_ID, HOT_ID, *self.ids[:-30], *self.ids[:20]]

    def past_scores(self):
        for run_id, watch_day in _RUN_DATES.items():
            for device in self.handsets:
                if device.tdid is not None and self.rng.random() < 0.9:
                    is_inactive = not device.installed <= watch_day < device.quits
                    probability = (self.rng.randint(0, 70) + 30 * is_inactive) / 100
                    yield from self.repeated(
                        {
                            "tdid": device.tdid,
                            "run_id": run_id,
                            "watch_day": watch_day,
                            "predicted_label": (
                                "1.0" if probability > 0.5 and run_id != 9 else "0.0"
                            ),
                            "churn_probability": probability,
                        }
                    )

    def reports(self, time_column: str):
        """Yield base report rows with timestamps on half-hour boundaries to produce frequent ties."""
        for log_day, device, app_key in self.visits(_REPORT_DAYS):
            timestamp_ms = self.spoiled(
                epoch_millis(log_day, 30 * self.rng.randrange(6)), EDGE_CASE_TIMESTAMPS
            )
            user_key = {
                "tdid": device.tdid,
                "app_key": self.spoiled(app_key, [None, ""]),
            }
            yield user_key | {time_column: timestamp_ms, "log_day": log_day}

    def session_reports(self):
        for i, report in enumerate(self.reports("start_time")):
            version = self.spoiled(f"7.{self.rng.randrange(3)}", [None, "", "7.1 "])
            duration_seconds = self.spoiled(
                self.rng.choice([60, 1799, 1800, 3600]),
                [None, 0, -5, 86_400, 86_401, 2**31 - 1],
                0.1,
            )
            details = {
                "session_id": 2**40 + i,
                "app_version": version,
                "stay_seconds": duration_seconds,
            }
            yield from self.repeated(details | report)

    def crash_reports(self):
        for i, report in enumerate(self.reports("crash_time")):
            kind = self.spoiled("Timeout", [None, "", "timeout"], 0.2)
            error = {"kind": kind, "fatal": self.spoiled(True, [None, False], 0.4)}
            frames = self.rng.sample(
                ["app.save", "app.load", "App.load", "lib.app.io", None],
                self.rng.randrange(4),
            )
            details = {
                "error": self.spoiled(error, [None]),
                "frames": self.spoiled(frames, [None]),
            }
            if self.rng.random() < 0.3:
                yield from self.repeated({"report_id": 2**40 + i} | details | report)
