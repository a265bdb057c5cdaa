"""Writer for JSON rule files that users can edit and the library can read back."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.filesystem import create_file
from tallyhouse.sinks.folders import VersionedFolder
from tallyhouse.sources.rule_files import INCOME_MEMBER, KEYWORDS_MEMBER


def write_rule_file(
    spark: SparkSession, rules: Sequence[dict], output_dir: str, sub_account: str
) -> str:
    """Write ``rules``, given in priority order, to a new version of ``output_dir`` and return that version's path."""
    rules_by_category = {
        rule["category"]: {
            INCOME_MEMBER: rule["is_income"],
            KEYWORDS_MEMBER: rule["keywords"],
        }
        for rule in rules
    }
    json_text = json.dumps(rules_by_category, indent=2, ensure_ascii=False) + "\n"
    with VersionedFolder(spark, output_dir).new_version() as location:
        create_file(
            spark, f"{location}/KatMap{sub_account}.json", json_text.encode("utf-8")
        )
    return location
