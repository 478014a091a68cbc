"""Run a job from the command line: ``python -m fleetgrain --help``."""

from fleetgrain.cli import main

main()
