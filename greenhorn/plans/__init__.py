"""Table definitions, pipeline steps and maintenance jobs composed from operators."""
