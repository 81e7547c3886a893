from wardsignal.cli import main
from wardsignal.llm import queries

main(modules=[queries])
