"""The XML payload in which a trigger tells the mailer whom it is for."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The mailer's payload format. A parameter is named after a classification column, in upper case.
PAYLOAD_FORMAT = "<NONAME><PARAMS>{parameters}</PARAMS></NONAME>"
PARAMETER_FORMAT = '<PARAM NAME="{name}"><![CDATA[%s]]></PARAM>'
PARAMETERS = ("preferred_weekday", "preferred_hour", "perfect_hour")


def render_payload(**parameters: Column) -> Column:
    """The payload for whole-number parameters, written unpadded and in the order given."""
    elements = "".join(
        PARAMETER_FORMAT.format(name=name.upper()) for name in parameters
    )
    return F.format_string(
        PAYLOAD_FORMAT.format(parameters=elements), *parameters.values()
    )


def parse_payload(payload: Column) -> Column:
    """A struct of ``readable`` and the untrimmed text of each of :data:`PARAMETERS`.

    ``readable`` says that the payload is well-formed XML. A parameter comes from the first element
    with its name and is null if that is missing or empty.

    The built-ins cannot do this: ``xpath_string`` fails the job on a broken payload, and
    ``from_xml`` accepts trailing junk, any root element and names in the wrong case.
    """
    fields = ", ".join(f"{name} string" for name in PARAMETERS)

    # Nested, so that it is shipped by value and executors need no copy of this package.
    @F.arrow_udf(f"readable boolean, {fields}")
    def parse(payloads: pa.Array) -> pa.Array:
        from xml.etree import ElementTree

        def parameters_of(text: str | None) -> dict:
            try:
                root = ElementTree.fromstring(text or "")
            except ElementTree.ParseError:
                return {"readable": False}
            found = {}
            for element in root.findall("PARAMS/PARAM") if root.tag == "NONAME" else ():
                found.setdefault(
                    element.get("NAME"), "".join(element.itertext()) or None
                )
            return {
                "readable": True,
                **{name: found.get(name.upper()) for name in PARAMETERS},
            }

        shape = pa.struct(
            [("readable", pa.bool_()), *[(name, pa.string()) for name in PARAMETERS]]
        )
        distinct = payloads.dictionary_encode(null_encoding="encode")
        parsed = pa.array(
            [parameters_of(text) for text in distinct.dictionary.to_pylist()], shape
        )
        return parsed.take(distinct.indices)

    return parse(F.try_validate_utf8(payload))
