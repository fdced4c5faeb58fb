"""Command-line entry for the batch jobs that take paths as arguments.

    python -m termflow.cli wordcount <input folder> <output folder>
    python -m termflow.cli value-total <key/value line table>

``wordcount`` counts whitespace-separated words in a folder of text files and
writes ``word<TAB>count`` lines into a new output folder (it fails if the
folder exists).  ``value-total`` sums the integer values of a key/value line
table, writes rejected lines below the work folder and prints the total
with the numbers of good and bad lines.  Without its arguments a command
prints its usage and exits with status 2.
"""

from __future__ import annotations

import sys

USAGE = {
    "wordcount": "usage: python -m termflow.cli wordcount <input folder> <output folder>",
    "value-total": "usage: python -m termflow.cli value-total <key/value line table>",
}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in USAGE:
        print("\n".join(USAGE.values()), file=sys.stderr)
        return 2
    command, rest = args[0], args[1:]
    needed = 2 if command == "wordcount" else 1
    if len(rest) != needed:
        print(USAGE[command], file=sys.stderr)
        return 2

    from termflow.plans.key_values import value_total
    from termflow.plans.text_files import word_count_folder
    from termflow.session import build_session

    spark = build_session(app_name=f"termflow-{command}")
    if command == "wordcount":
        counts = word_count_folder(spark, rest[0], rest[1])
        print(f"{counts.count()} distinct words written to {rest[1]}")
    else:
        row = value_total(spark, rest[0]).first()
        print(f"total={row['total']} good_lines={row['good_lines']} bad_lines={row['bad_lines']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
