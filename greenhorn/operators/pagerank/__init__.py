"""Weekly weighted PageRank over each tag's loser-to-winner contest graph.

All weekly graphs are derived from one table of dated edges (:mod:`links`). Each iteration (:mod:`walk`) joins the
rank rows to the edges and sums contributions by target. Every few iterations, the rank history (:mod:`trails`) is
checkpointed to shared storage and tested for convergence (:mod:`stopping`). The :mod:`solver` processes weeks in
chunks, warm-starting each from the previous one. When there are many graphs that each fit in a single task, they are
distributed across tasks and solved locally (:mod:`packed`), which avoids the per-iteration shuffles.
"""
