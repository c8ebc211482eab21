"""k-means clustering.

``features`` is either a list of numeric columns or the name of one vector column. Distance is
Euclidean. Ties go to the highest cluster id, and an empty cluster keeps its centroid.

Spark MLlib's k-means cannot be used here because it does not accept initial centroids.
"""

from tallymill.operators.clustering.centres import (
    Step,
    assign_clusters,
    centres_table,
    update_centres,
)
from tallymill.operators.clustering.lloyd import (
    Fit,
    equal_start,
    kmeans,
    kmeans_sweep,
    to_float32,
)
from tallymill.operators.clustering.seeding import (
    collect_vectors,
    draw_rows,
    learn_centres,
    seed_centres,
)
from tallymill.operators.clustering.silhouette import silhouettes

__all__ = [
    "Fit",
    "Step",
    "assign_clusters",
    "centres_table",
    "collect_vectors",
    "draw_rows",
    "equal_start",
    "kmeans",
    "kmeans_sweep",
    "learn_centres",
    "seed_centres",
    "silhouettes",
    "to_float32",
    "update_centres",
]
