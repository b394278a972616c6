"""Batch analytics jobs over a data folder, with each job's default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.addresses import local_networks
from sensorlake.operators import (assets, beacons, detections, digest, dns, enrich, graph, inventory, lookalikes, scoring,
                                  timeline, tls, traffic)
from sensorlake.operators.digest import Rule
from sensorlake.operators.dns import local_zones
from sensorlake.plans.history import roll_up_history
from sensorlake.session import new_run_dir
from sensorlake.tables import load


def _nets(spark: SparkSession, data_dir: str):
    return local_networks(load(spark, data_dir, "site_lists"))


def daily_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_host_traffic(load(spark, data_dir, "conn_log"), _nets(spark, data_dir))


def top_talkers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_talkers_per_day(load(spark, data_dir, "conn_log"))


def failed_connection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.failed_connection_rate(load(spark, data_dir, "conn_log"))


def long_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.long_connections(load(spark, data_dir, "conn_log"))


def service_port_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.service_port_rollup(load(spark, data_dir, "conn_log"))


def capture_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.capture_loss(load(spark, data_dir, "conn_log"))


def import_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.import_lag_histogram(load(spark, data_dir, "conn_log"))


def dedup_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated table partitioned by import date and read it back."""
    out = new_run_dir(spark, "dedup_connections")
    conn = load(spark, data_dir, "conn_log")
    traffic.write_dedup_connections(conn, out)
    return spark.read.schema(conn.schema).parquet(out).select(*conn.columns)


def beaconing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.beaconing_candidates(load(spark, data_dir, "conn_log"))


def host_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.host_activity_sessions(load(spark, data_dir, "conn_log"))


def approx_distinct_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_distinct_peers(load(spark, data_dir, "conn_log"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_duration_quantiles(load(spark, data_dir, "conn_log"))


def conn_sample_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.conn_sample_by_service(load(spark, data_dir, "conn_log"))


def dns_nxdomain_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return dns.dns_nxdomain_by_host(load(spark, data_dir, "dns_log"))


def newly_seen_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return dns.newly_seen_domains(load(spark, data_dir, "dns_log"))


def dns_tunneling_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return dns.dns_tunneling_suspects(load(spark, data_dir, "dns_log"))


def external_dns_names(spark: SparkSession, data_dir: str) -> DataFrame:
    sl = load(spark, data_dir, "site_lists")
    return dns.external_dns_names(load(spark, data_dir, "dns_log"), local_networks(sl),
                                  local_zones(sl))


def approx_distinct_domains_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dns.approx_distinct_domains_per_day(load(spark, data_dir, "dns_log"))


def approx_top_dns_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return dns.approx_top_dns_queries(load(spark, data_dir, "dns_log"))


def known_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.known_hosts(load(spark, data_dir, "conn_log"), _nets(spark, data_dir))


def known_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.known_services(load(spark, data_dir, "conn_log"), _nets(spark, data_dir))


def known_certs(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.known_certs(load(spark, data_dir, "ssl_log"), load(spark, data_dir, "x509_log"),
                              _nets(spark, data_dir))


def software_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.software_inventory(load(spark, data_dir, "http_log"), load(spark, data_dir, "ssh_log"))


def vulnerable_software(spark: SparkSession, data_dir: str) -> DataFrame:
    sl = load(spark, data_dir, "site_lists")
    return assets.vulnerable_software(load(spark, data_dir, "http_log"),
                                      load(spark, data_dir, "ssh_log"), sl, local_networks(sl))


def software_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.software_version_changes(load(spark, data_dir, "http_log"),
                                           load(spark, data_dir, "ssh_log"))


def certificate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tls.certificate_checks(load(spark, data_dir, "ssl_log"), load(spark, data_dir, "x509_log"))


def host_certs_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return tls.host_certs_only(load(spark, data_dir, "x509_log"))


def certificate_expiry_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    return tls.certificate_expiry_soon(load(spark, data_dir, "x509_log"))


def tls_sessions_by_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tls.tls_sessions_by_certificate(load(spark, data_dir, "ssl_log"),
                                           load(spark, data_dir, "x509_log"))


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.new_devices(load(spark, data_dir, "conn_log"))


def plaintext_http(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.plaintext_http(load(spark, data_dir, "http_log"))


def notice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notices to a notice table and read it back."""
    out = new_run_dir(spark, "notices")
    notices = detections.notice_feed(load(spark, data_dir, "conn_log"), load(spark, data_dir, "http_log"))
    notices.write.mode("overwrite").parquet(out)
    return spark.read.schema(notices.schema).parquet(out)


def ssh_bruteforce(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.ssh_bruteforce(load(spark, data_dir, "ssh_log"))


def sql_injection_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.sql_injection_requests(load(spark, data_dir, "http_log"))


def sql_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.sql_injection(load(spark, data_dir, "http_log"))


def ftp_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.ftp_activity(load(spark, data_dir, "ftp_log"), load(spark, data_dir, "site_lists"))


def ssh_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    sl = load(spark, data_dir, "site_lists")
    return detections.ssh_geo(load(spark, data_dir, "ssh_log"), sl, local_networks(sl))


def ssh_interesting_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.ssh_interesting_hosts(load(spark, data_dir, "ssh_log"),
                                            load(spark, data_dir, "dns_log"),
                                            load(spark, data_dir, "site_lists"))


def file_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.file_hashes(load(spark, data_dir, "files_log"))


def malware_hash_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.malware_hash_match(load(spark, data_dir, "files_log"),
                                         load(spark, data_dir, "site_lists"))


def shell_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.shell_signatures(load(spark, data_dir, "payloads"), load(spark, data_dir, "conn_log"),
                                       load(spark, data_dir, "site_lists"))


def notice_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names for the endpoints of the notice table written by ``notice_feed``."""
    return enrich.notice_hostnames(notice_feed(spark, data_dir), load(spark, data_dir, "dns_log"))


def conn_destination_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.conn_destination_names(load(spark, data_dir, "conn_log"), load(spark, data_dir, "dns_log"))


def http_with_conn(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.http_with_conn(load(spark, data_dir, "http_log"), load(spark, data_dir, "conn_log"))


def internal_host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.internal_host_components(load(spark, data_dir, "conn_log"), _nets(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.host_pagerank(load(spark, data_dir, "conn_log"))


def lateral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.lateral_reach(load(spark, data_dir, "ssh_log"), load(spark, data_dir, "conn_log"),
                               _nets(spark, data_dir))


def host_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.host_role_clusters(load(spark, data_dir, "conn_log"), load(spark, data_dir, "dns_log"),
                                      load(spark, data_dir, "http_log"))


def conn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.conn_anomaly_scores(load(spark, data_dir, "conn_log"))


def dga_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.dga_domain_scores(load(spark, data_dir, "dns_log"))


def traffic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.traffic_volume_forecast(load(spark, data_dir, "conn_log"), _nets(spark, data_dir))


def port_scan_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.port_scan_suspects(load(spark, data_dir, "conn_log"))


def dns_fast_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    return dns.dns_fast_flux(load(spark, data_dir, "dns_log"))


def cert_reuse_across_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tls.cert_reuse_across_hosts(load(spark, data_dir, "ssl_log"), load(spark, data_dir, "x509_log"),
                                       _nets(spark, data_dir))


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookalikes.lookalike_domains(load(spark, data_dir, "dns_log"),
                                        local_zones(load(spark, data_dir, "site_lists")))


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = {kind: load(spark, data_dir, f"{kind}_log") for kind in timeline.DETAILS}
    return timeline.incident_timeline(logs, load(spark, data_dir, "site_lists"))


def beacon_jitter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return beacons.beacon_jitter_profiles(load(spark, data_dir, "conn_log"))


def conn_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a history from the connection log and return its totals table."""
    return roll_up_history(spark, new_run_dir(spark, "history"), load(spark, data_dir, "conn_log"))


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = [load(spark, data_dir, f"{kind}_log") for kind in ("conn", "dns", "http", "ssh", "ssl", "x509")]
    return inventory.device_inventory(*logs, _nets(spark, data_dir))


def daily_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All detections of the site policy in one report.

    The software rules share one pass over the HTTP and SSH banners.
    """
    sl = load(spark, data_dir, "site_lists")
    nets = local_networks(sl)
    sightings = assets.software_sightings(load(spark, data_dir, "http_log"), load(spark, data_dir, "ssh_log")).distinct().checkpoint()
    both = ("id_orig_h", "id_resp_h")
    return digest.daily_alert_digest([
        Rule("sql_injection_requests", sql_injection_requests(spark, data_dir), both),
        Rule("ftp_activity", ftp_activity(spark, data_dir), both),
        Rule("malware_hash_match", malware_hash_match(spark, data_dir), both),
        Rule("shell_signatures", shell_signatures(spark, data_dir), both),
        Rule("certificate_checks", certificate_checks(spark, data_dir), ("id_resp_h",)),
        Rule("ssh_interesting_hosts", ssh_interesting_hosts(spark, data_dir), ("host",)),
        Rule("software_version_changes", assets.version_changes_of(sightings), ("host",)),
        Rule("vulnerable_software", assets.vulnerable_of(sightings, sl, nets), ("host",), "first_seen"),
        Rule("external_dns_names", external_dns_names(spark, data_dir), ("answer",), "first_seen"),
        Rule("ssh_bruteforce", ssh_bruteforce(spark, data_dir), ("id_orig_h",), "window_start"),
        Rule("ssh_geo", ssh_geo(spark, data_dir).filter("watched"), ("remote_h",)),
    ])
