"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` -- the
folder holding the feed tables -- and returns the job's result DataFrame;
intermediate tables are published to a fresh run folder under the cluster's
shared ``spark.checkpoint.dir``."""
