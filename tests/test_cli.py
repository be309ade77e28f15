from datetime import date

from starmart import cli


def parse_command(command):
    return vars(cli.build_parser().parse_args(command.split()))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.all_jobs())
