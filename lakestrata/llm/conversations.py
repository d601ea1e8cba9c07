"""Formatting conversations for training, with marks for what the model should learn to write.

Turns are brought together by conversation with one shuffle and a sort, and rendered in a stream, so a task holds one
conversation at a time. A conversation becomes one text and therefore has to fit into one row.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.chat_templates import compile_template, lines_again, unescape

#: Each turn between marks, its role on the first line. Only what the assistant says is learned.
CHAT_TEMPLATE = """
{%- for message in messages -%}
{{ '<|im_start|>' ~ (message.role | escape | one_line) ~ '\\n' }}
{%- if message.role == 'assistant' -%}
{%- generation %}{{ message.text | escape }}{% endgeneration -%}
{%- else -%}
{{ message.text | escape }}
{%- endif -%}
{{ '<|im_end|>\\n' }}
{%- endfor -%}
"""
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
BATCH_CHARACTERS = 8 << 20
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _batches(rows, schema: pa.Schema, size):
    """Rows as Arrow batches of bounded text size; a longer row comes alone."""
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += size(row)
        if held >= BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, held = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``conv_id, formatted, learned``: each conversation as one text, and the spans of it to learn, in code points.

    ``turns`` has a row for each turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns go by number, then by role and text;
    repeated rows are turns of their own, and null roles and texts count as empty. Turns without a number come first, and
    those without ``conv_id`` form one conversation.
    """
    compile_template(template)  # a faulty template fails here instead of in a task

    def render(batches):
        write = compile_template(template)
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))

        def conversations():
            for conv_id, found in groupby(rows, key=lambda r: r[0]):
                out = write([{"role": role or "", "text": text or ""} for _, role, text in found])
                yield {"conv_id": conv_id, "formatted": out.text, "learned": [{"start": a, "end": b} for a, b in out.learned]}

        schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(SPAN))])
        yield from _batches(conversations(), schema, lambda r: len(r["formatted"]))

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(render, "conv_id long, formatted string, learned array<struct<start:long,end:long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, length``: the turns and all learned text of conversations in ``CHAT_TEMPLATE``, as first written.

    ``length`` counts the code points of the formatted text.
    """
    def read(batches):
        def conversations():
            for batch in batches:
                for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned"))):
                    turns = [{"role": unescape(lines_again(role)), "text": unescape(said)} for role, said in _TURN.findall(text)]
                    learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                    yield {"conv_id": conv_id, "turns": turns, "learned": learned, "length": len(text)}

        schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(TURN)), ("learned", pa.string()), ("length", pa.int64())])
        yield from _batches(conversations(), schema, lambda r: r["length"])

    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        read, "conv_id long, turns array<struct<role:string,text:string>>, learned string, length long")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Each conversation's turns and learned text, read back from its formatted text, as counts and digests."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.col("length").alias("formatted_chars"))
