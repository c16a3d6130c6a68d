${reports/segment_report_single}
