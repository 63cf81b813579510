"""Generate LLM explanations of a run's findings. Detection is statistical; the model only describes the results."""

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from threading import Thread

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.monitoring.catalogue import LAYER_METRICS

logger = logging.getLogger(__name__)

Model = Callable[[str, str], str | None]
"""A callable that takes a system prompt and a user prompt, and returns the completion or None if unavailable."""

SYSTEM_PROMPT = (
    "You write for the on-call engineer of a payment reconciliation job. In at most four sentences, say "
    "what is unusual about the run and in which layer it most likely starts. Quote only the figures you "
    "are given and name no cause that they do not show. Data flows through these layers in order: "
    + "; ".join(
        f"{layer} ({', '.join(metrics)})" for layer, metrics in LAYER_METRICS.items()
    )
    + "."
)


@dataclass(frozen=True)
class ChatModel:
    """HTTP client for a model served through a chat completions API.

    Returns None for completions truncated at ``max_tokens``.
    """

    url: str
    name: str
    api_key: str | None = field(default=None, repr=False)
    max_tokens: int = 500
    timeout_seconds: float = 60
    attempts: int = 3

    def __call__(self, system_prompt: str, user_prompt: str) -> str | None:
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": user_prompt},
        ]
        body = {
            "model": self.name,
            "messages": messages,
            "max_tokens": self.max_tokens,
            "temperature": 0,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        for attempt in range(self.attempts):
            time.sleep(2**attempt - 1)
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    choice = json.load(response)["choices"][0]
                    completion = choice["message"]["content"]
                    return (
                        None if choice.get("finish_reason") == "length" else completion
                    )
            except (
                OSError,
                HTTPException,
                ValueError,
                LookupError,
                TypeError,
            ) as error:
                logger.warning("model %s gave no answer: %s", self.name, error)
        return None


def generate_narratives(
    summaries: DataFrame,
    model: Model | None = None,
    tasks: int = 4,
    concurrency_per_task: int = 8,
    patience_seconds: float = 120,
) -> DataFrame:
    """Generate a ``narrative`` for each row returned by ``summaries.summarize``.

    The model is called from the executors, so persist the result to avoid repeating the calls. A task
    stops calling the model after ``patience_seconds`` without a response. If there is no model or no
    response, the narrative falls back to a template so that alerts are not blocked. ``narrated_by``
    records whether the model or the template was used.
    """
    fallback_text = F.format_string(
        "The run departs from normal first in the %s layer (%s), with %d more finding(s) further on: %s.",
        "origin_layer",
        "origin_metrics",
        "downstream_findings",
        "digest",
    )
    if model is None:
        with_responses = summaries.withColumn("answer", F.lit(None).cast("string"))
    else:

        def fetch_response(prompt: str, responses: list, index: int) -> None:
            responses[index] = model(SYSTEM_PROMPT, prompt) or None

        @F.pandas_udf("string")
        def query_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            deadline = time.monotonic() + patience_seconds
            for prompts in batches:
                responses, start = [None] * len(prompts), 0
                while start < len(prompts) and time.monotonic() < deadline:
                    indices = range(
                        start, min(start + concurrency_per_task, len(prompts))
                    )
                    # Use daemon threads because a hung call cannot be cancelled, only abandoned.
                    threads = [
                        Thread(
                            target=fetch_response,
                            args=(prompts[i], responses, i),
                            daemon=True,
                        )
                        for i in indices
                    ]
                    for thread in threads:
                        thread.start()
                    for thread in threads:
                        thread.join(max(deadline - time.monotonic(), 0))
                    if any(responses[i] for i in indices):
                        deadline = time.monotonic() + patience_seconds
                    start = indices.stop
                yield pd.Series(responses, dtype=object)

        prompt = F.format_string(
            "Unusual metrics: %s. The earliest is in layer %s.",
            "digest",
            "origin_layer",
        )
        with_responses = summaries.repartition(tasks).withColumn(
            "answer", query_model.asNondeterministic()(prompt)
        )
    return with_responses.select(
        "run_id",
        "run_date",
        "finding_count",
        "origin_layer",
        F.coalesce("answer", fallback_text).alias("narrative"),
        F.when(F.isnull("answer"), "template").otherwise("model").alias("narrated_by"),
    )
