"""Backends that generate replies to review prompts.

A ``TextReviewer`` maps one prompt to one reply and may raise. A ``Respondent`` takes a
DataFrame of prompts and adds ``reply_text`` and ``error_text`` columns.
"""

import json
import os
import re
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.plans.review.prompts import FORECAST_CAPTION
from framecast.plans.review.replies import QUANTITY_KEY, REASONING_KEY, latest_replies

TextReviewer = Callable[[str], str]
Respondent = Callable[[DataFrame], DataFrame]

SETTING_PREFIX = "spark.framecast.review."


def make_live_respondent(reviewer: TextReviewer, calls_per_task: int = 1) -> Respondent:
    """Create a respondent that calls ``reviewer`` once per prompt on the executors, recording errors per row.

    Every Spark action on the result calls the reviewer again, so materialize it before use.
    """

    def call_reviewer(prompt: str) -> tuple[str | None, str | None]:
        try:
            return _sanitize_utf8(reviewer(prompt)), None
        except Exception as error:
            return None, _sanitize_utf8(f"{type(error).__name__}: {error}")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                replies, errors = zip(
                    *map_fn(call_reviewer, batch["prompt"].to_pylist())
                )
                output_batch = batch.append_column(
                    "reply_text", pa.array(replies, pa.string())
                )
                yield output_batch.append_column(
                    "error_text", pa.array(errors, pa.string())
                )

    def respond(prompts: DataFrame) -> DataFrame:
        schema = f"{prompts.schema.toDDL()}, reply_text string, error_text string"
        return prompts.mapInArrow(process_batches, schema)

    return respond


def make_replay_respondent(replies: DataFrame) -> Respondent:
    """Create a respondent that replays each forecast's latest reply, or sets ``error_text`` if it has none."""

    def respond(prompts: DataFrame) -> DataFrame:
        recorded_replies = latest_replies(
            replies.join(prompts, "forecast_id", "left_semi")
        )
        joined = prompts.join(recorded_replies, "forecast_id", "left")
        error = F.when(F.col("reply_id").isNull(), "no recorded reply").otherwise(
            F.col("error_text")
        )
        return joined.select(*prompts.columns, "reply_text", error.alias("error_text"))

    return respond


def dry_run_reply(prompt: str) -> str:
    """Return a stub reply that adds 5% to the forecast, without calling a model.

    To simulate failures, it raises for quantities ending in 3 and returns no JSON for those ending in 7.
    """
    quantity = int(
        re.findall(rf"^{FORECAST_CAPTION}: (-?[0-9]+)$", prompt, re.MULTILINE)[-1]
    )
    if quantity % 10 == 3:
        raise TimeoutError("rehearsed failure")
    if quantity % 10 == 7:
        return "There is too little to go on for this frame."
    payload = json.dumps(
        {QUANTITY_KEY: quantity + quantity // 20, REASONING_KEY: "uplift"}
    )
    return f"Here is my view: {payload} That is all."


@dataclass(frozen=True)
class HostedModel:
    """A reviewer that calls an HTTP chat endpoint.

    Header values may reference environment variables, as in ``Bearer $MODEL_KEY``. These are expanded
    on the executor, so API keys never appear in query plans, logs or stored tables.
    """

    url: str | None
    model: str | None
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 15
    temperature: float = 0.2
    max_tokens: int = 2048

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HostedModel":
        """Build a client from the ``url``, ``model`` and ``header.<name>`` keys under ``spark.framecast.review``."""
        settings = spark.conf.getAll
        header_prefix = f"{SETTING_PREFIX}header."
        headers = {
            name.removeprefix(header_prefix): value
            for name, value in settings.items()
            if name.startswith(header_prefix)
        }
        return cls(
            settings.get(f"{SETTING_PREFIX}url"),
            settings.get(f"{SETTING_PREFIX}model"),
            headers,
        )

    def __call__(self, prompt: str) -> str:
        if not self.url:
            raise ConnectionError(f"{SETTING_PREFIX}url is not set")
        body = {
            "model": self.model,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {
            name: os.path.expandvars(value).strip()
            for name, value in self.headers.items()
        }
        request = urllib.request.Request(
            self.url,
            json.dumps(body).encode(),
            {"Content-Type": "application/json", **headers},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            payload = json.load(response)
        # Chat endpoints return either a list of choices or a list of content blocks.
        if "choices" in payload:
            return payload["choices"][0]["message"]["content"]
        return "".join(block.get("text", "") for block in payload["content"])


def _sanitize_utf8(text: str) -> str:
    """Replace lone surrogates with question marks so that the text can be encoded as UTF-8."""
    return text.encode(errors="replace").decode()
