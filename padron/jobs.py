"""The register's batch jobs by name, for running them from the command line or a scheduler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from padron.plans import addresses, changes, columns, counts, events, export, family, groups, history, ingest, names, overview, people
from padron.plans import places, profile, quality, ranks, refresh, stored

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ownership_profile": profile.ownership_profile_from,
    "joined_people_vehicles": profile.joined_people_vehicles_from,
    "ownership_profile_with_address": profile.ownership_profile_with_address_from,
    "people_gender_labels": people.people_gender_labels_from,
    "belonging_ownership_labels": people.belonging_ownership_labels_from,
    "postcode_numeric_check": people.postcode_numeric_check_from,
    "person_addresses": people.person_addresses_from,
    "gender_literal_lookup": people.gender_literal_lookup_from,
    "electric_vehicle_owners": people.electric_vehicle_owners_from,
    "family_totals": family.family_totals_from,
    "familiares_from_counts": family.familiares_from_counts_from,
    "familiares_reconciliation": family.familiares_reconciliation_from,
    "family_total_quantiles": family.family_total_quantiles_from,
    "large_family_vehicle_owners": family.large_family_vehicle_owners_from,
    "ownership_label_counts": counts.ownership_label_counts_from,
    "family_class_counts": counts.family_class_counts_from,
    "vehicles_per_owner": counts.vehicles_per_owner_from,
    "owners_per_vehicle": counts.owners_per_vehicle_from,
    "distinct_owners_approx": counts.distinct_owners_approx_from,
    "co_owner_groups": groups.co_owner_groups_from,
    "belongings_orphans": quality.belongings_orphans_from,
    "duplicate_belongings": quality.duplicate_belongings_from,
    "conflicting_belongings": quality.conflicting_belongings_from,
    "current_belongings": quality.current_belongings_from,
    "address_orphans": quality.address_orphans_from,
    "normalized_addresses": addresses.normalized_addresses_from,
    "shared_plates": quality.shared_plates_from,
    "vehicle_kind_fuel_counts": quality.vehicle_kind_fuel_counts_from,
    "latin1_line_decode": ingest.latin1_line_decode_from,
    "vehiculos_csv_scan": ingest.vehiculos_csv_scan_from,
    "pertenencias_csv_scan": ingest.pertenencias_csv_scan_from,
    "domicilios_csv_scan": ingest.domicilios_csv_scan_from,
    "personas_csv_scan": ingest.personas_csv_scan_from,
    "familias_csv_scan": ingest.familias_csv_scan_from,
    "csv_malformed_lines": ingest.csv_malformed_lines_from,
    "vehiculos_typed_view": ingest.vehiculos_typed_view_from,
    "ownership_profile_export": export.ownership_profile_export_from,
    "text_export_roundtrip": export.text_export_roundtrip_from,
    "personas_table_load": stored.personas_table_load_from,
    "refresh_gate": stored.refresh_gate_from,
    "family_classification": stored.family_classification_from,
    "family_refresh": stored.family_refresh_from,
    "stored_table_query": stored.stored_table_query_from,
    "people_files_merge": refresh.people_files_merge_from,
    "source_files_refresh": refresh.source_files_refresh_from,
    "belongings_flag_history": history.belongings_flag_history_from,
    "vehicles_by_place_report": places.vehicles_by_place_report_from,
    "table_column_profile": columns.table_column_profile_from,
    "person_name_normalization": names.person_name_normalization_from,
    "census_person_links": names.census_person_links_from,
    "events_with_last_order": events.events_with_last_order_from,
    "event_sequences": events.event_sequences_from,
    "ownership_overlaps": history.ownership_overlaps_from,
    "order_value_ranks": ranks.order_value_ranks_from,
    "best_parts": ranks.best_parts_from,
    "top_owners": ranks.top_owners_from,
    "register_changes": changes.register_changes_from,
    "ownership_profile_preview": profile.ownership_profile_preview_from,
    "people_overview": overview.people_overview_from,
    "anonymous_people_release": overview.anonymous_people_release_from,
    "ownership_trend": overview.ownership_trend_from,
}
